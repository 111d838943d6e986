-- uses: annotated_click_lines
, weeks AS (SELECT DISTINCT uid, category, CAST(date_trunc('week', day) AS DATE) AS week_start FROM visits)
SELECT w.category, w.week_start, count(*) AS users,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM weeks n
           WHERE n.uid = w.uid AND n.category = w.category AND n.week_start = w.week_start + INTERVAL 7 DAY)) AS returning
FROM weeks w
GROUP BY w.category, w.week_start
