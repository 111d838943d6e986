-- uses: annotated_click_lines
SELECT CAST(m AS INTEGER) AS min_days, category, count(*) AS users
FROM user_days JOIN range(1, 11) r(m) ON active_days >= m
GROUP BY m, category
