-- Facilities penalized in each of the last three twelve-month periods.
SELECT * FROM (
  SELECT ccn,
         COUNT(*) FILTER (WHERE d BETWEEN DATE '2024-10-01' AND DATE '2025-09-30') AS penalties_p1,
         COUNT(*) FILTER (WHERE d BETWEEN DATE '2023-10-01' AND DATE '2024-09-30') AS penalties_p2,
         COUNT(*) FILTER (WHERE d BETWEEN DATE '2022-10-01' AND DATE '2023-09-30') AS penalties_p3
  FROM (SELECT (CASE WHEN regexp_extract(cms_certification_number_ccn, '[0-9]+') <> '' THEN lpad(right(regexp_extract(cms_certification_number_ccn, '[0-9]+'), 6), 6, '0') END) AS ccn, CAST(COALESCE(try_strptime(penalty_date, '%Y-%m-%d'), try_strptime(penalty_date, '%Y-%m-%d %H:%M:%S'), try_strptime(penalty_date, '%m/%d/%Y'), try_strptime(penalty_date, '%Y%m%d')) AS DATE) AS d FROM penalties)
  WHERE ccn IS NOT NULL AND d IS NOT NULL AND d <= DATE '2025-09-30'
  GROUP BY ccn)
WHERE penalties_p1 > 0 AND penalties_p2 > 0 AND penalties_p3 > 0
