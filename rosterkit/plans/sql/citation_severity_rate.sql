-- Look-back severity weight per 100 certified beds of each cited facility.
WITH roster AS (
    SELECT ccn, (CASE WHEN upper(trim(regexp_replace(state, '\s+', ' ', 'g'))) IN ('AK','AL','AR','AZ','CA','CO','CT','DC','DE','FL','GA','HI','IA','ID','IL','IN','KS','KY','LA','MA','MD','ME','MI','MN','MO','MS','MT','NC','ND','NE','NH','NJ','NM','NV','NY','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VA','VT','WA','WI','WV','WY','PR','GU','VI','AS','MP') THEN upper(trim(regexp_replace(state, '\s+', ' ', 'g'))) END) AS state,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(number_of_certified_beds, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(number_of_certified_beds, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS number_of_certified_beds,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(average_number_of_residents_per_day, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(average_number_of_residents_per_day, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS average_number_of_residents_per_day,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(overall_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(overall_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS overall_rating, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(staffing_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(staffing_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS staffing_rating,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(rn_staffing_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(rn_staffing_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS rn_staffing_rating, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(qm_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(qm_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS qm_rating
    FROM (SELECT *, (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn,
                 row_number() OVER (PARTITION BY (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) ORDER BY line_no) AS rn
          FROM provider_info) WHERE ccn IS NOT NULL AND rn = 1
),
sev AS (
  SELECT ccn, SUM(w) AS s
  FROM (SELECT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn, CAST(COALESCE(try_strptime(survey_date, '%Y-%m-%d'), try_strptime(survey_date, '%Y-%m-%d %H:%M:%S'), try_strptime(survey_date, '%m/%d/%Y'), try_strptime(survey_date, '%Y%m%d')) AS DATE) AS d,
               (CASE WHEN (CASE WHEN scope_severity_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE NULLIF(regexp_extract(upper(scope_severity_code), '[A-L]'), '') END) IN ('A','B','C') THEN 1 WHEN (CASE WHEN scope_severity_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE NULLIF(regexp_extract(upper(scope_severity_code), '[A-L]'), '') END) IN ('D','E','F') THEN 2 WHEN (CASE WHEN scope_severity_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE NULLIF(regexp_extract(upper(scope_severity_code), '[A-L]'), '') END) IN ('G','H','I') THEN 4 WHEN (CASE WHEN scope_severity_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A') THEN NULL ELSE NULLIF(regexp_extract(upper(scope_severity_code), '[A-L]'), '') END) IN ('J','K','L') THEN 8 ELSE 0 END) AS w FROM health_citations)
  WHERE ccn IS NOT NULL AND (d IS NULL OR d >= DATE '2022-10-16')
  GROUP BY ccn)
SELECT sev.ccn, CASE WHEN r.number_of_certified_beds <> 0 THEN sev.s / r.number_of_certified_beds * 100 END
       AS severity_rate_per_100_beds
FROM sev LEFT JOIN roster r ON sev.ccn = r.ccn
