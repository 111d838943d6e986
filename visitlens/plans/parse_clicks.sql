-- uses: annotated_click_lines
SELECT file_name, byte_offset, uid, url, referrer, ts_raw, title FROM parsed
