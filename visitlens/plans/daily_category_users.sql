-- uses: annotated_click_lines
SELECT category, day, count(DISTINCT uid) AS users, count(*) AS visits
FROM visits GROUP BY category, day
