-- uses: annotated_click_lines
, qualified AS (
    SELECT uid, category, day AS qualified_on
    FROM (SELECT uid, category, day, row_number() OVER (PARTITION BY uid, category ORDER BY day) AS nth
          FROM (SELECT DISTINCT uid, category, day FROM visits))
    WHERE nth = 3
)
SELECT cd.category, cd.day, count(q.uid) AS users
FROM (SELECT DISTINCT category, day FROM visits) cd
LEFT JOIN qualified q ON q.category = cd.category AND q.qualified_on <= cd.day
GROUP BY cd.category, cd.day
