-- uses: annotated_click_lines
SELECT is_wildcard, match_key, category, line_no FROM resolved
