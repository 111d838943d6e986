-- uses: annotated_click_lines
SELECT file_name, byte_offset, ts_raw, ts_seconds, day FROM parsed
