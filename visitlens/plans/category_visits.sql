-- uses: annotated_click_lines
SELECT file_name, byte_offset, uid, host, category, match_kind, day FROM visits
