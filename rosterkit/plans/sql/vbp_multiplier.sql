-- Incentive multiplier of each facility's first value-based purchasing row.
SELECT ccn, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(incentive_payment_multiplier, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(incentive_payment_multiplier, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS vbp_incentive_multiplier
FROM (SELECT *, (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn,
             row_number() OVER (PARTITION BY (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) ORDER BY line_no) AS rn
      FROM vbp_performance)
WHERE ccn IS NOT NULL AND rn = 1
