-- Sign of each reported measure: -1 when lower is better.
SELECT m.measure_id, CASE WHEN d.measure_id IS NOT NULL THEN -1 ELSE 1 END AS sign
FROM (SELECT measure_id FROM qm_claims WHERE measure_id IS NOT NULL
      UNION SELECT measure_id FROM qm_mds WHERE measure_id IS NOT NULL) m
LEFT JOIN (SELECT DISTINCT measure_id FROM measure_direction WHERE direction = 'lower_is_better') d
  ON m.measure_id = d.measure_id
