-- uses: annotated_click_lines
SELECT category, match_kind, count(*) AS visits, count(DISTINCT uid) AS users
FROM visits GROUP BY category, match_kind
