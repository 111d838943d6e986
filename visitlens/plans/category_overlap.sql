-- uses: annotated_click_lines
SELECT a.category AS category_a, b.category AS category_b, count(*) AS users
FROM habitual a JOIN habitual b ON a.uid = b.uid AND a.category < b.category
GROUP BY a.category, b.category
