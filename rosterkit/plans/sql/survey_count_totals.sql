-- Survey counters summed per facility over all cycles.
SELECT ccn, COALESCE(SUM((CASE WHEN regexp_matches(regexp_replace(regexp_replace(deficiency_count, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(deficiency_count, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END)), 0.0) AS deficiency_count,
       COALESCE(SUM((CASE WHEN regexp_matches(regexp_replace(regexp_replace(complaint_count, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(complaint_count, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END)), 0.0) AS complaint_count,
       COALESCE(SUM((CASE WHEN regexp_matches(regexp_replace(regexp_replace(revisit_count, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(revisit_count, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END)), 0.0) AS revisit_count,
       COALESCE(SUM((CASE WHEN regexp_matches(regexp_replace(regexp_replace(fire_deficiency_count, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(fire_deficiency_count, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END)), 0.0) AS fire_deficiency_count
FROM (SELECT *, (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn FROM survey_summary)
WHERE ccn IS NOT NULL
GROUP BY ccn
