-- Roster numerics flagged, then filled by state median and overall median.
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
sm AS (SELECT state, median(number_of_certified_beds) AS sm_number_of_certified_beds, median(average_number_of_residents_per_day) AS sm_average_number_of_residents_per_day, median(overall_rating) AS sm_overall_rating, median(staffing_rating) AS sm_staffing_rating, median(rn_staffing_rating) AS sm_rn_staffing_rating, median(qm_rating) AS sm_qm_rating FROM roster WHERE state IS NOT NULL GROUP BY state),
f AS (SELECT roster.*, COALESCE(number_of_certified_beds, sm_number_of_certified_beds) AS f_number_of_certified_beds, COALESCE(average_number_of_residents_per_day, sm_average_number_of_residents_per_day) AS f_average_number_of_residents_per_day, COALESCE(overall_rating, sm_overall_rating) AS f_overall_rating, COALESCE(staffing_rating, sm_staffing_rating) AS f_staffing_rating, COALESCE(rn_staffing_rating, sm_rn_staffing_rating) AS f_rn_staffing_rating, COALESCE(qm_rating, sm_qm_rating) AS f_qm_rating
      FROM roster LEFT JOIN sm ON roster.state = sm.state),
gm AS (SELECT median(f_number_of_certified_beds) AS gm_number_of_certified_beds, median(f_average_number_of_residents_per_day) AS gm_average_number_of_residents_per_day, median(f_overall_rating) AS gm_overall_rating, median(f_staffing_rating) AS gm_staffing_rating, median(f_rn_staffing_rating) AS gm_rn_staffing_rating, median(f_qm_rating) AS gm_qm_rating FROM f)
SELECT ccn, state, COALESCE(f_number_of_certified_beds, gm_number_of_certified_beds) AS number_of_certified_beds, COALESCE(f_average_number_of_residents_per_day, gm_average_number_of_residents_per_day) AS average_number_of_residents_per_day, COALESCE(f_overall_rating, gm_overall_rating) AS overall_rating, COALESCE(f_staffing_rating, gm_staffing_rating) AS staffing_rating, COALESCE(f_rn_staffing_rating, gm_rn_staffing_rating) AS rn_staffing_rating, COALESCE(f_qm_rating, gm_qm_rating) AS qm_rating,
       CAST(number_of_certified_beds IS NULL AS INTEGER) AS number_of_certified_beds_was_missing, CAST(average_number_of_residents_per_day IS NULL AS INTEGER) AS average_number_of_residents_per_day_was_missing, CAST(overall_rating IS NULL AS INTEGER) AS overall_rating_was_missing, CAST(staffing_rating IS NULL AS INTEGER) AS staffing_rating_was_missing, CAST(rn_staffing_rating IS NULL AS INTEGER) AS rn_staffing_rating_was_missing, CAST(qm_rating IS NULL AS INTEGER) AS qm_rating_was_missing
FROM f, gm
