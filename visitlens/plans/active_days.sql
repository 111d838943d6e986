-- uses: annotated_click_lines
SELECT uid, category, active_days FROM user_days
