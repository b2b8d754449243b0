-- Look-back penalty count, fine total and any payment denial per facility.
SELECT ccn, COUNT(*) AS penalty_events_36mo, COALESCE(SUM(amount), 0.0) AS total_fines_usd_36mo,
       CAST(MAX(flag) AS INTEGER) AS had_any_payment_denial
FROM (SELECT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn, CAST(COALESCE(try_strptime(penalty_date, '%Y-%m-%d'), try_strptime(penalty_date, '%Y-%m-%d %H:%M:%S'), try_strptime(penalty_date, '%m/%d/%Y'), try_strptime(penalty_date, '%Y%m%d')) AS DATE) AS d,
             (CASE WHEN regexp_matches(regexp_replace(regexp_replace(fine_amount, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(fine_amount, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS amount, (CASE WHEN upper(payment_denial) IN ('Y', 'YES', 'TRUE', '1') THEN 1 ELSE 0 END) AS flag FROM penalties)
WHERE ccn IS NOT NULL AND (d IS NULL OR d >= DATE '2022-10-16')
GROUP BY ccn
