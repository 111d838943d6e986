-- uses: annotated_click_lines
SELECT category, count(*) AS users
FROM (SELECT category, uid FROM visits
      WHERE contains(regexp_extract(file_name, '[^/]*$'), 'urldatav2')
      GROUP BY category, uid HAVING count(DISTINCT day) >= 3)
GROUP BY category
