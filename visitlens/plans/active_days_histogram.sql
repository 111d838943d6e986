-- uses: annotated_click_lines
SELECT category, active_days, count(*) AS users FROM user_days GROUP BY category, active_days
