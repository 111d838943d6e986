-- uses: annotated_click_lines
SELECT 'ALL' AS category, count(DISTINCT uid) AS users FROM visits
