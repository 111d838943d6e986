-- uses: annotated_click_lines
SELECT DISTINCT uid FROM parsed
