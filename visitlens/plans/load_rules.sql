-- uses: annotated_click_lines
SELECT line_no, pattern, is_wildcard, match_key, category FROM rules
