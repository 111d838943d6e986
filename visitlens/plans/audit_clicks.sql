-- uses: annotated_click_lines
SELECT file_name, byte_offset, line, outcome AS reason FROM click_class WHERE outcome <> 'visit'
