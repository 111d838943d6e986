-- uses: annotated_click_lines
SELECT host, stem, wildcard_category FROM host_class
