-- uses: annotated_click_lines
SELECT host, exact_category FROM host_class
