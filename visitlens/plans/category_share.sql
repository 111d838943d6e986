-- uses: annotated_click_lines
SELECT a.category, a.users, t.total_users, a.users / t.total_users AS share
FROM audience a CROSS JOIN (SELECT count(DISTINCT uid) AS total_users FROM parsed) t
