-- uses: annotated_click_lines
SELECT file_name, byte_offset, line FROM click_lines
WHERE contains(regexp_extract(file_name, '[^/]*$'), 'urldatav2')
