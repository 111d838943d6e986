-- uses: annotated_click_lines
SELECT line, CAST(sum(n) AS BIGINT) AS copies, count(DISTINCT file_name) AS files, max(n) > 1 AS same_offset
FROM (SELECT line, file_name, byte_offset, count(*) AS n FROM click_lines GROUP BY line, file_name, byte_offset)
GROUP BY line HAVING sum(n) >= 2
