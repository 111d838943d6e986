-- uses: annotated_click_lines
SELECT r.is_wildcard, r.match_key, r.category,
       CAST(coalesce(u.visits, 0) AS BIGINT) AS visits, CAST(coalesce(u.users, 0) AS BIGINT) AS users
FROM resolved r
LEFT JOIN (SELECT match_kind = 'wildcard' AS is_wildcard,
                  CASE WHEN match_kind = 'wildcard' THEN stem ELSE host END AS match_key,
                  count(*) AS visits, count(DISTINCT uid) AS users
           FROM visits GROUP BY 1, 2) u USING (is_wildcard, match_key)
