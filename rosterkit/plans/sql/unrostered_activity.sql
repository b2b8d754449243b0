-- Rows and facilities of each fact extract naming a facility off the roster.
SELECT 'penalties' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE k.ccn IS NULL) AS orphan_rows,
       COUNT(DISTINCT f.ccn) AS facilities, COUNT(DISTINCT f.ccn) FILTER (WHERE k.ccn IS NULL) AS orphan_facilities
FROM (SELECT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn FROM penalties) f
LEFT JOIN (SELECT DISTINCT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn FROM provider_info) k ON f.ccn = k.ccn
WHERE f.ccn IS NOT NULL UNION ALL 
SELECT 'survey_dates' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE k.ccn IS NULL) AS orphan_rows,
       COUNT(DISTINCT f.ccn) AS facilities, COUNT(DISTINCT f.ccn) FILTER (WHERE k.ccn IS NULL) AS orphan_facilities
FROM (SELECT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn FROM survey_dates) f
LEFT JOIN (SELECT DISTINCT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn FROM provider_info) k ON f.ccn = k.ccn
WHERE f.ccn IS NOT NULL UNION ALL 
SELECT 'survey_summary' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE k.ccn IS NULL) AS orphan_rows,
       COUNT(DISTINCT f.ccn) AS facilities, COUNT(DISTINCT f.ccn) FILTER (WHERE k.ccn IS NULL) AS orphan_facilities
FROM (SELECT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn FROM survey_summary) f
LEFT JOIN (SELECT DISTINCT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn FROM provider_info) k ON f.ccn = k.ccn
WHERE f.ccn IS NOT NULL UNION ALL 
SELECT 'health_citations' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE k.ccn IS NULL) AS orphan_rows,
       COUNT(DISTINCT f.ccn) AS facilities, COUNT(DISTINCT f.ccn) FILTER (WHERE k.ccn IS NULL) AS orphan_facilities
FROM (SELECT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn FROM health_citations) f
LEFT JOIN (SELECT DISTINCT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn FROM provider_info) k ON f.ccn = k.ccn
WHERE f.ccn IS NOT NULL UNION ALL 
SELECT 'vbp_performance' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE k.ccn IS NULL) AS orphan_rows,
       COUNT(DISTINCT f.ccn) AS facilities, COUNT(DISTINCT f.ccn) FILTER (WHERE k.ccn IS NULL) AS orphan_facilities
FROM (SELECT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn FROM vbp_performance) f
LEFT JOIN (SELECT DISTINCT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn FROM provider_info) k ON f.ccn = k.ccn
WHERE f.ccn IS NOT NULL UNION ALL 
SELECT 'qm_claims' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE k.ccn IS NULL) AS orphan_rows,
       COUNT(DISTINCT f.ccn) AS facilities, COUNT(DISTINCT f.ccn) FILTER (WHERE k.ccn IS NULL) AS orphan_facilities
FROM (SELECT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn FROM qm_claims) f
LEFT JOIN (SELECT DISTINCT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn FROM provider_info) k ON f.ccn = k.ccn
WHERE f.ccn IS NOT NULL UNION ALL 
SELECT 'qm_mds' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE k.ccn IS NULL) AS orphan_rows,
       COUNT(DISTINCT f.ccn) AS facilities, COUNT(DISTINCT f.ccn) FILTER (WHERE k.ccn IS NULL) AS orphan_facilities
FROM (SELECT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn FROM qm_mds) f
LEFT JOIN (SELECT DISTINCT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn FROM provider_info) k ON f.ccn = k.ccn
WHERE f.ccn IS NOT NULL
