-- Rows, distinct rows, repeats and largest copy count per fact extract.
SELECT 'penalties' AS table_name, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated, MAX(n) AS max_copies
FROM (SELECT COUNT(*) AS n FROM penalties GROUP BY cms_certification_number_ccn, penalty_date, penalty_type, fine_amount, payment_denial, payment_denial_length_in_days, processing_date, received_at)
UNION ALL
SELECT 'survey_dates', SUM(n), COUNT(*), SUM(n) - COUNT(*), MAX(n)
FROM (SELECT COUNT(*) AS n FROM survey_dates GROUP BY cms_certification_number_ccn, survey_type, health_survey_date, prior_health_survey_date, fire_safety_survey_date, survey_cycle)
UNION ALL
SELECT 'survey_summary', SUM(n), COUNT(*), SUM(n) - COUNT(*), MAX(n)
FROM (SELECT COUNT(*) AS n FROM survey_summary GROUP BY cms_certification_number_ccn, inspection_cycle, health_survey_date, deficiency_count, complaint_count, revisit_count, fire_deficiency_count)
UNION ALL
SELECT 'health_citations', SUM(n), COUNT(*), SUM(n) - COUNT(*), MAX(n)
FROM (SELECT COUNT(*) AS n FROM health_citations GROUP BY cms_certification_number_ccn, survey_date, survey_type, deficiency_prefix, deficiency_tag_number, deficiency_description, scope_severity_code, deficiency_corrected, correction_date, inspection_cycle, standard_deficiency, complaint_deficiency, received_at)
