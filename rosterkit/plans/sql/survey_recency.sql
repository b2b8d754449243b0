-- Latest health survey date per facility and days from it to the as-of date.
SELECT ccn, MAX(d) AS last_health_survey_date, CAST(date_diff('day', MAX(d), DATE '2025-09-30') AS INTEGER) AS days_since_last_health_survey
FROM (SELECT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn,
             greatest(CAST(COALESCE(try_strptime(health_survey_date, '%Y-%m-%d'), try_strptime(health_survey_date, '%Y-%m-%d %H:%M:%S'), try_strptime(health_survey_date, '%m/%d/%Y'), try_strptime(health_survey_date, '%Y%m%d')) AS DATE), CAST(COALESCE(try_strptime(prior_health_survey_date, '%Y-%m-%d'), try_strptime(prior_health_survey_date, '%Y-%m-%d %H:%M:%S'), try_strptime(prior_health_survey_date, '%m/%d/%Y'), try_strptime(prior_health_survey_date, '%Y%m%d')) AS DATE)) AS d FROM survey_dates)
WHERE ccn IS NOT NULL
GROUP BY ccn
