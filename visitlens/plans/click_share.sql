-- uses: annotated_click_lines
SELECT category, count(*) AS clicks, count(*) / sum(count(*)) OVER () AS share
FROM visits GROUP BY category
