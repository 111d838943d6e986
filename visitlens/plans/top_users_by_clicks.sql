-- uses: annotated_click_lines
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY lines DESC, uid) AS INTEGER) AS rank, uid, lines, days
    FROM (SELECT uid, count(*) AS lines, count(DISTINCT day) AS days FROM parsed GROUP BY uid))
WHERE rank <= 20
