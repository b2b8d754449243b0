-- Per facility and measure: latest and previous dated period, change, direction-adjusted change.
WITH long AS (
    SELECT 'claims' AS source, line_no, (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn, measure_id,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(score, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(score, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS value, CAST(COALESCE(try_strptime(period_start_date, '%Y-%m-%d'), try_strptime(period_start_date, '%Y-%m-%d %H:%M:%S'), try_strptime(period_start_date, '%m/%d/%Y'), try_strptime(period_start_date, '%Y%m%d')) AS DATE) AS period_start, CAST(COALESCE(try_strptime(period_end_date, '%Y-%m-%d'), try_strptime(period_end_date, '%Y-%m-%d %H:%M:%S'), try_strptime(period_end_date, '%m/%d/%Y'), try_strptime(period_end_date, '%Y%m%d')) AS DATE) AS period_end
    FROM qm_claims
    UNION ALL
    SELECT 'mds' AS source, line_no, (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn, measure_id,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(score, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(score, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS value, CAST(COALESCE(try_strptime(period_start_date, '%Y-%m-%d'), try_strptime(period_start_date, '%Y-%m-%d %H:%M:%S'), try_strptime(period_start_date, '%m/%d/%Y'), try_strptime(period_start_date, '%Y%m%d')) AS DATE) AS period_start, CAST(COALESCE(try_strptime(period_end_date, '%Y-%m-%d'), try_strptime(period_end_date, '%Y-%m-%d %H:%M:%S'), try_strptime(period_end_date, '%m/%d/%Y'), try_strptime(period_end_date, '%Y%m%d')) AS DATE) AS period_end
    FROM qm_mds
), per_period AS (
    SELECT ccn, measure_id, period_end, value FROM (
        SELECT *, row_number() OVER (PARTITION BY ccn, measure_id, period_end
            ORDER BY (source = 'mds') DESC, line_no DESC) AS rn
        FROM long WHERE ccn IS NOT NULL AND measure_id IS NOT NULL AND period_end IS NOT NULL) WHERE rn = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ccn, measure_id ORDER BY period_end DESC) AS r FROM per_period
), lower_better AS (
    SELECT DISTINCT measure_id FROM measure_direction WHERE direction = 'lower_is_better'
)
SELECT l.ccn, l.measure_id, l.period_end AS latest_period_end, l.value AS latest_value,
       p.period_end AS previous_period_end, p.value AS previous_value,
       l.value - p.value AS change,
       (CASE WHEN d.measure_id IS NOT NULL THEN -1 ELSE 1 END) * (l.value - p.value) AS adjusted_change
FROM ranked l
LEFT JOIN ranked p ON p.ccn = l.ccn AND p.measure_id = l.measure_id AND p.r = 2
LEFT JOIN lower_better d ON d.measure_id = l.measure_id
WHERE l.r = 1
