-- uses: annotated_click_lines
SELECT hl.host, list(w.stem ORDER BY length(w.stem) DESC, w.stem) AS stems,
       list(w.category ORDER BY length(w.stem) DESC, w.stem)[1] AS category, hl.lines
FROM host_lines hl JOIN wild_rules w ON contains(hl.host, w.stem)
WHERE NOT EXISTS (SELECT 1 FROM exact_rules e WHERE e.match_key = hl.host)
GROUP BY hl.host, hl.lines HAVING count(*) >= 2
