-- uses: annotated_click_lines
SELECT category, CAST(sum(users) AS BIGINT) AS users
FROM (SELECT category, users FROM audience
      UNION ALL SELECT 'AllUIDCount', count(DISTINCT uid) FROM parsed)
GROUP BY category
