-- uses: annotated_click_lines
SELECT category, count(*) AS users
FROM (SELECT category, uid FROM visits GROUP BY category, uid HAVING count(DISTINCT day_shanghai) >= 3)
GROUP BY category
