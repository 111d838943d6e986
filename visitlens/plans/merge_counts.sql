-- uses: split_merge_lines
SELECT category, CAST(sum(w) AS BIGINT) AS users
FROM (SELECT CASE WHEN len(f) = 2 THEN f[1]
                  WHEN len(f) = 1 AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
                  THEN 'AllUIDCount' END AS category,
             CASE WHEN len(f) = 2 THEN 1 ELSE TRY_CAST(f[1] AS BIGINT) END AS w
      FROM merge_split)
WHERE category IS NOT NULL GROUP BY category
