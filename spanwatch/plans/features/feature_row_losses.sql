-- uses: slot_traffic_features, build_feature_table
WITH reasons AS (
  SELECT s.bridge_id, CASE
    WHEN row_number() OVER (PARTITION BY s.bridge_id ORDER BY s.time) <= 5 THEN 'warm_up'
    WHEN s.unique_boats_count = 0 THEN 'no_ships'
    WHEN s.average_width + s.average_length IS NULL THEN 'no_size'
    WHEN f.time IS NULL THEN 'shadowed'
    ELSE 'kept' END AS reason
  FROM slot_traffic_features s
    LEFT JOIN build_feature_table f ON s.bridge_id = f.bridge_id AND s.time = f.time)
SELECT bridge_id, count(reason) AS slots,
  count(*) FILTER (reason = 'warm_up') AS warm_up,
  count(*) FILTER (reason = 'no_ships') AS no_ships,
  count(*) FILTER (reason = 'no_size') AS no_size,
  count(*) FILTER (reason = 'shadowed') AS shadowed,
  count(*) FILTER (reason = 'kept') AS kept
FROM bridges LEFT JOIN reasons USING (bridge_id)
GROUP BY bridge_id
