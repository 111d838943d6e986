-- uses: annotated_click_lines
SELECT category, uid FROM habitual
