-- Shared steps for DuckDB reference queries over the view merge_lines.
WITH
merge_split AS (
    SELECT file_name, line,
           string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f
    FROM merge_lines
)
