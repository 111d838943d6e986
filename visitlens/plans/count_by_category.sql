-- uses: split_merge_lines
SELECT f[1] AS category, count(*) AS users FROM merge_split WHERE len(f) = 2 GROUP BY f[1]
