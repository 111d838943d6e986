-- uses: annotated_click_lines
SELECT CASE WHEN contains(url, '://') THEN split_part(url, '://', 1) ELSE '' END AS scheme,
       count(*) AS lines, count(host) AS with_host
FROM parsed GROUP BY 1
