-- Mean and sample deviation of latest measure values per state and nationally.
WITH roster AS (
    SELECT ccn, (CASE WHEN upper(trim(regexp_replace(state, '\s+', ' ', 'g'))) IN ('AK','AL','AR','AZ','CA','CO','CT','DC','DE','FL','GA','HI','IA','ID','IL','IN','KS','KY','LA','MA','MD','ME','MI','MN','MO','MS','MT','NC','ND','NE','NH','NJ','NM','NV','NY','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VA','VT','WA','WI','WV','WY','PR','GU','VI','AS','MP') THEN upper(trim(regexp_replace(state, '\s+', ' ', 'g'))) END) AS state,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(number_of_certified_beds, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(number_of_certified_beds, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS number_of_certified_beds,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(average_number_of_residents_per_day, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(average_number_of_residents_per_day, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS average_number_of_residents_per_day,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(overall_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(overall_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS overall_rating, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(staffing_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(staffing_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS staffing_rating,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(rn_staffing_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(rn_staffing_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS rn_staffing_rating, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(qm_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(qm_rating, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS qm_rating
    FROM (SELECT *, (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn,
                 row_number() OVER (PARTITION BY (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) ORDER BY line_no) AS rn
          FROM provider_info) WHERE ccn IS NOT NULL AND rn = 1
), long AS (
    SELECT 'claims' AS source, line_no, (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn, measure_id,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(score, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(score, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS value, CAST(COALESCE(try_strptime(period_start_date, '%Y-%m-%d'), try_strptime(period_start_date, '%Y-%m-%d %H:%M:%S'), try_strptime(period_start_date, '%m/%d/%Y'), try_strptime(period_start_date, '%Y%m%d')) AS DATE) AS period_start, CAST(COALESCE(try_strptime(period_end_date, '%Y-%m-%d'), try_strptime(period_end_date, '%Y-%m-%d %H:%M:%S'), try_strptime(period_end_date, '%m/%d/%Y'), try_strptime(period_end_date, '%Y%m%d')) AS DATE) AS period_end
    FROM qm_claims
    UNION ALL
    SELECT 'mds' AS source, line_no, (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn, measure_id,
           (CASE WHEN regexp_matches(regexp_replace(regexp_replace(score, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(regexp_replace(score, '[,$%]', '', 'g'), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS value, CAST(COALESCE(try_strptime(period_start_date, '%Y-%m-%d'), try_strptime(period_start_date, '%Y-%m-%d %H:%M:%S'), try_strptime(period_start_date, '%m/%d/%Y'), try_strptime(period_start_date, '%Y%m%d')) AS DATE) AS period_start, CAST(COALESCE(try_strptime(period_end_date, '%Y-%m-%d'), try_strptime(period_end_date, '%Y-%m-%d %H:%M:%S'), try_strptime(period_end_date, '%m/%d/%Y'), try_strptime(period_end_date, '%Y%m%d')) AS DATE) AS period_end
    FROM qm_mds
), latest AS (
    SELECT ccn, measure_id, value, period_end, source, line_no FROM (
        SELECT *, row_number() OVER (PARTITION BY ccn, measure_id
            ORDER BY period_end IS NOT NULL DESC, period_end DESC, (source = 'mds') DESC, line_no DESC) AS rn
        FROM long WHERE ccn IS NOT NULL) WHERE rn = 1
),
j AS (SELECT latest.*, roster.state FROM latest LEFT JOIN roster ON latest.ccn = roster.ccn)
SELECT state, measure_id, COUNT(value) AS n, AVG(value) AS mean, CASE WHEN COUNT(value) >= 2 THEN stddev_samp(value) END AS std
FROM j WHERE state IS NOT NULL GROUP BY state, measure_id
UNION ALL
SELECT 'US', measure_id, COUNT(value), AVG(value), CASE WHEN COUNT(value) >= 2 THEN stddev_samp(value) END
FROM j GROUP BY measure_id
