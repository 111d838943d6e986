-- Shared steps for DuckDB reference queries over the views click_lines and host_rules:
-- every log line with its fields, host, epoch seconds, days, category and outcome.
WITH
split_lines AS (
    SELECT file_name, byte_offset, file_time, line,
           string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f
    FROM click_lines
),
all_lines AS (
    SELECT file_name, byte_offset, file_time, line, len(f) AS n_fields,
           f[1] AS uid, f[2] AS url, f[3] AS referrer, f[4] AS ts_raw, f[5] AS title
    FROM split_lines
),
annotated AS (
    SELECT *,
           CASE WHEN regexp_matches(url, '^http:///*[^/]')
                THEN regexp_replace(split_part(url, '/', 3), '^([^:]*):[^:]+:*$', '\1') END AS host,
           CASE WHEN regexp_matches(ts_raw, '^[+-]?[0-9]+$')
                 AND TRY_CAST(ts_raw AS BIGINT) BETWEEN -62135510400 AND 253402214399
                THEN TRY_CAST(ts_raw AS BIGINT) END AS ts_seconds
    FROM all_lines
),
rule_parts AS (
    SELECT line_no, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM host_rules
),
rules AS (
    SELECT line_no, p[1] AS pattern, starts_with(p[1], '*.') AS is_wildcard,
           CASE WHEN starts_with(p[1], '*.') THEN substr(p[1], 3) ELSE p[1] END AS match_key,
           p[2] AS category
    FROM rule_parts WHERE len(p) = 2
),
resolved AS (
    SELECT is_wildcard, match_key,
           CASE WHEN is_wildcard THEN arg_max(category, line_no) ELSE arg_min(category, line_no) END AS category,
           CASE WHEN is_wildcard THEN max(line_no) ELSE min(line_no) END AS line_no
    FROM rules GROUP BY is_wildcard, match_key
),
exact_rules AS (SELECT match_key, category FROM resolved WHERE NOT is_wildcard),
wild_rules AS (SELECT match_key AS stem, category FROM resolved WHERE is_wildcard),
log_hosts AS (SELECT DISTINCT host FROM annotated WHERE n_fields >= 4 AND host IS NOT NULL),
wild_ranked AS (
    SELECT h.host, w.stem, w.category,
           row_number() OVER (PARTITION BY h.host ORDER BY length(w.stem) DESC, w.stem) AS rn
    FROM log_hosts h JOIN wild_rules w ON contains(h.host, w.stem)
),
wild_match AS (SELECT host, stem, category AS wildcard_category FROM wild_ranked WHERE rn = 1),
host_class AS (
    SELECT h.host, e.category AS exact_category, wm.stem, wm.wildcard_category,
           coalesce(e.category, wm.wildcard_category) AS category,
           CASE WHEN e.category IS NOT NULL THEN 'exact'
                WHEN wm.wildcard_category IS NOT NULL THEN 'wildcard' END AS match_kind
    FROM log_hosts h
    LEFT JOIN exact_rules e ON e.match_key = h.host
    LEFT JOIN wild_match wm ON wm.host = h.host
),
click_class AS (
    SELECT a.*, hc.category, hc.match_kind, hc.stem,
           CAST(DATE '1970-01-01' + CAST(floor(a.ts_seconds / 86400.0) AS INTEGER) AS DATE) AS day,
           CAST(timezone('Asia/Shanghai', to_timestamp(a.ts_seconds)) AS DATE) AS day_shanghai,
           CASE WHEN a.n_fields < 4 THEN 'short_line'
                WHEN a.host IS NULL THEN 'bad_url'
                WHEN hc.category IS NULL THEN 'unclassified'
                WHEN a.ts_raw = '' THEN 'empty_timestamp'
                WHEN a.ts_seconds IS NULL THEN 'bad_timestamp'
                ELSE 'visit' END AS outcome
    FROM annotated a LEFT JOIN host_class hc ON hc.host = a.host
),
parsed AS (SELECT * FROM click_class WHERE n_fields >= 4),
visits AS (SELECT * FROM click_class WHERE outcome = 'visit'),
user_days AS (SELECT uid, category, count(DISTINCT day) AS active_days FROM visits GROUP BY uid, category),
habitual AS (SELECT category, uid FROM user_days WHERE active_days >= 3),
audience AS (SELECT category, count(*) AS users FROM habitual GROUP BY category),
host_lines AS (SELECT host, count(*) AS lines FROM parsed WHERE host IS NOT NULL GROUP BY host)
