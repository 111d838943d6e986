-- uses: annotated_click_lines
SELECT h.uid, list(h.category ORDER BY h.category) AS categories,
       list(h.active_days ORDER BY h.category) AS days, t.total_days
FROM (SELECT uid, category, active_days FROM user_days WHERE active_days >= 3) h
JOIN (SELECT uid, count(DISTINCT day) AS total_days FROM visits GROUP BY uid) t USING (uid)
GROUP BY h.uid, t.total_days
