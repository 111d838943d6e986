-- uses: annotated_click_lines
SELECT day, count(DISTINCT uid) AS users, count(*) AS lines
FROM parsed WHERE day IS NOT NULL GROUP BY day
