-- Summary statistics of the numeric log columns. One row of nulls keeps those of an empty log.
SELECT column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std,
  min(v) AS minimum, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
  quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90, max(v) AS maximum
FROM (
  SELECT nullif(COLUMNS(* EXCLUDE (log_id, ship_name, time, destination))::DOUBLE, 'NaN'::DOUBLE)
  FROM (FROM vessel_log UNION ALL BY NAME SELECT NULL AS log_id))
UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
