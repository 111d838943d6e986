-- uses: annotated_click_lines
SELECT count(DISTINCT uid) AS users FROM parsed
