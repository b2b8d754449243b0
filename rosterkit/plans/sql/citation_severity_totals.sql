-- Look-back sum of citation severity weights per facility.
SELECT ccn, CAST(SUM(w) AS DOUBLE) AS severity_weight_sum_36mo
FROM (SELECT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn, CAST(COALESCE(try_strptime(survey_date, '%Y-%m-%d'), try_strptime(survey_date, '%Y-%m-%d %H:%M:%S'), try_strptime(survey_date, '%m/%d/%Y'), try_strptime(survey_date, '%Y%m%d')) AS DATE) AS d,
             (CASE WHEN (CASE WHEN scope_severity_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE NULLIF(regexp_extract(upper(scope_severity_code), '[A-L]'), '') END) IN ('A','B','C') THEN 1 WHEN (CASE WHEN scope_severity_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE NULLIF(regexp_extract(upper(scope_severity_code), '[A-L]'), '') END) IN ('D','E','F') THEN 2 WHEN (CASE WHEN scope_severity_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE NULLIF(regexp_extract(upper(scope_severity_code), '[A-L]'), '') END) IN ('G','H','I') THEN 4 WHEN (CASE WHEN scope_severity_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE NULLIF(regexp_extract(upper(scope_severity_code), '[A-L]'), '') END) IN ('J','K','L') THEN 8 ELSE 0 END) AS w FROM health_citations)
WHERE ccn IS NOT NULL AND (d IS NULL OR d >= DATE '2022-10-16')
GROUP BY ccn
