-- uses: annotated_click_lines
SELECT category, users FROM audience
