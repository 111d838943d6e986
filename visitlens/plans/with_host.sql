-- uses: annotated_click_lines
SELECT file_name, byte_offset, url, host FROM parsed
