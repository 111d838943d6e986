-- uses: annotated_click_lines
SELECT lateness_days, count(*) AS lines, count(DISTINCT uid) AS users
FROM (SELECT CAST(CAST(timezone('UTC', file_time) AS DATE) - day AS INTEGER) AS lateness_days, uid
      FROM parsed WHERE day IS NOT NULL)
GROUP BY lateness_days
