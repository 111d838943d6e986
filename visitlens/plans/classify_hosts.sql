-- uses: annotated_click_lines
SELECT host, category, match_kind FROM host_class
