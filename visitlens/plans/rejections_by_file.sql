-- uses: annotated_click_lines
SELECT file_name, outcome, count(*) AS lines FROM click_class GROUP BY file_name, outcome
