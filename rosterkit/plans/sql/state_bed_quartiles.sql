-- Exact quartiles of beds and residents per valid state.
WITH roster AS (
    SELECT ccn, (CASE WHEN upper(trim(regexp_replace(state, '\s+', ' ', 'g'))) IN ('AK','AL','AR','AZ','CA','CO','CT','DC','DE','FL','GA','HI','IA','ID','IL','IN','KS','KY','LA','MA','MD','ME','MI','MN','MO','MS','MT','NC','ND','NE','NH','NJ','NM','NV','NY','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VA','VT','WA','WI','WV','WY','PR','GU','VI','AS','MP') THEN upper(trim(regexp_replace(state, '\s+', ' ', 'g'))) END) AS state,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(number_of_certified_beds, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(number_of_certified_beds, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS number_of_certified_beds,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(average_number_of_residents_per_day, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(average_number_of_residents_per_day, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS average_number_of_residents_per_day,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(overall_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(overall_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS overall_rating, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(staffing_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(staffing_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS staffing_rating,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(rn_staffing_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(rn_staffing_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS rn_staffing_rating, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(qm_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(qm_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS qm_rating
    FROM (SELECT *, (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn,
                 row_number() OVER (PARTITION BY (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) ORDER BY line_no) AS rn
          FROM provider_info) WHERE ccn IS NOT NULL AND rn = 1
)
SELECT state,
       quantile_cont(number_of_certified_beds, 0.25) AS beds_p25, quantile_cont(number_of_certified_beds, 0.5) AS beds_p50,
       quantile_cont(number_of_certified_beds, 0.75) AS beds_p75,
       quantile_cont(average_number_of_residents_per_day, 0.25) AS residents_p25,
       quantile_cont(average_number_of_residents_per_day, 0.5) AS residents_p50,
       quantile_cont(average_number_of_residents_per_day, 0.75) AS residents_p75
FROM roster WHERE state IS NOT NULL GROUP BY state
