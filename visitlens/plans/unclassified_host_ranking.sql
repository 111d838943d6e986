-- uses: annotated_click_lines
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY users DESC, lines DESC, host) AS INTEGER) AS rank, host, users, lines
    FROM (SELECT host, count(DISTINCT uid) AS users, count(*) AS lines
          FROM parsed WHERE host IS NOT NULL AND category IS NULL GROUP BY host))
WHERE rank <= 100
