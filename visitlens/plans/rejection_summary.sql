-- uses: annotated_click_lines
SELECT outcome, count(*) AS lines FROM click_class GROUP BY outcome
