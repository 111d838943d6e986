-- uses: annotated_click_lines
SELECT category, week_start, count(*) AS users
FROM (SELECT category, uid, CAST(date_trunc('week', day) AS DATE) AS week_start
      FROM visits GROUP BY 1, 2, 3 HAVING count(DISTINCT day) >= 3)
GROUP BY category, week_start
