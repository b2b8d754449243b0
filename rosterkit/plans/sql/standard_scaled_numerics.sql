-- Roster numerics centered and divided by the population deviation.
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
s AS (SELECT AVG(number_of_certified_beds) AS m_number_of_certified_beds, stddev_pop(number_of_certified_beds) AS s_number_of_certified_beds, AVG(average_number_of_residents_per_day) AS m_average_number_of_residents_per_day, stddev_pop(average_number_of_residents_per_day) AS s_average_number_of_residents_per_day, AVG(overall_rating) AS m_overall_rating, stddev_pop(overall_rating) AS s_overall_rating, AVG(staffing_rating) AS m_staffing_rating, stddev_pop(staffing_rating) AS s_staffing_rating, AVG(rn_staffing_rating) AS m_rn_staffing_rating, stddev_pop(rn_staffing_rating) AS s_rn_staffing_rating, AVG(qm_rating) AS m_qm_rating, stddev_pop(qm_rating) AS s_qm_rating FROM roster)
SELECT ccn, CASE WHEN number_of_certified_beds IS NULL THEN NULL WHEN s_number_of_certified_beds = 0 THEN 0.0 ELSE (number_of_certified_beds - m_number_of_certified_beds) / s_number_of_certified_beds END AS number_of_certified_beds, CASE WHEN average_number_of_residents_per_day IS NULL THEN NULL WHEN s_average_number_of_residents_per_day = 0 THEN 0.0 ELSE (average_number_of_residents_per_day - m_average_number_of_residents_per_day) / s_average_number_of_residents_per_day END AS average_number_of_residents_per_day, CASE WHEN overall_rating IS NULL THEN NULL WHEN s_overall_rating = 0 THEN 0.0 ELSE (overall_rating - m_overall_rating) / s_overall_rating END AS overall_rating, CASE WHEN staffing_rating IS NULL THEN NULL WHEN s_staffing_rating = 0 THEN 0.0 ELSE (staffing_rating - m_staffing_rating) / s_staffing_rating END AS staffing_rating, CASE WHEN rn_staffing_rating IS NULL THEN NULL WHEN s_rn_staffing_rating = 0 THEN 0.0 ELSE (rn_staffing_rating - m_rn_staffing_rating) / s_rn_staffing_rating END AS rn_staffing_rating, CASE WHEN qm_rating IS NULL THEN NULL WHEN s_qm_rating = 0 THEN 0.0 ELSE (qm_rating - m_qm_rating) / s_qm_rating END AS qm_rating
FROM roster, s
