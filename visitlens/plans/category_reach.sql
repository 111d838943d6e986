-- uses: annotated_click_lines
SELECT category, count(DISTINCT uid) AS users, count(*) AS visits, count(DISTINCT day) AS active_days
FROM visits GROUP BY category
