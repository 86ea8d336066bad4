-- Per ship and ETA field, its range and whether it never changes.
SELECT ship_id, field_name, count(v) AS value_count, min(v) AS minimum, max(v) AS maximum,
  stddev_samp(v) AS std, count(v) >= 2 AND count(DISTINCT v) = 1 AS is_constant
FROM vessel_log UNPIVOT INCLUDE NULLS (v FOR field_name IN (COLUMNS('eta_')))
GROUP BY ship_id, field_name
