-- Raw severity spellings with row counts, letter and weight.
SELECT scope_severity_code AS raw_value, COUNT(*) AS rows, (CASE WHEN scope_severity_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE NULLIF(regexp_extract(upper(scope_severity_code), '[A-L]'), '') END) AS letter,
       (CASE WHEN (CASE WHEN scope_severity_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE NULLIF(regexp_extract(upper(scope_severity_code), '[A-L]'), '') END) IN ('A','B','C') THEN 1 WHEN (CASE WHEN scope_severity_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE NULLIF(regexp_extract(upper(scope_severity_code), '[A-L]'), '') END) IN ('D','E','F') THEN 2 WHEN (CASE WHEN scope_severity_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE NULLIF(regexp_extract(upper(scope_severity_code), '[A-L]'), '') END) IN ('G','H','I') THEN 4 WHEN (CASE WHEN scope_severity_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE NULLIF(regexp_extract(upper(scope_severity_code), '[A-L]'), '') END) IN ('J','K','L') THEN 8 ELSE 0 END) AS weight
FROM health_citations GROUP BY scope_severity_code
