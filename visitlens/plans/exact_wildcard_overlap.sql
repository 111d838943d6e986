-- uses: annotated_click_lines
SELECT hc.host, hc.exact_category, hc.wildcard_category, hl.lines
FROM host_class hc JOIN host_lines hl USING (host)
WHERE hc.exact_category IS NOT NULL AND hc.wildcard_category IS NOT NULL
  AND hc.wildcard_category <> hc.exact_category
