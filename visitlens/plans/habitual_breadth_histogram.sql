-- uses: annotated_click_lines
SELECT categories, count(*) AS users
FROM (SELECT uid, count(*) AS categories FROM habitual GROUP BY uid) GROUP BY categories
