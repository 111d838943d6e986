-- uses: annotated_click_lines
SELECT file_name, min(file_time) AS file_time, count(*) AS lines,
       CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes,
       contains(regexp_extract(file_name, '[^/]*$'), 'urldatav2') AS named
FROM click_lines GROUP BY file_name
