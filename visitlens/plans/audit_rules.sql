-- uses: annotated_click_lines
SELECT line_no, line, 'malformed' AS reason FROM rule_parts WHERE len(p) <> 2
UNION ALL
SELECT line_no, line, 'duplicate_exact' AS reason
FROM (SELECT line_no, line, min(line_no) OVER (PARTITION BY p[1]) AS first_line
      FROM rule_parts WHERE len(p) = 2 AND NOT starts_with(p[1], '*.'))
WHERE line_no > first_line
