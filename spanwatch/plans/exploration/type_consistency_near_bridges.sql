-- uses: log_near_bridges
SELECT bridge_id, count(ship_id) AS ships,
  coalesce(list(ship_id ORDER BY ship_id) FILTER (types != 1), []) AS inconsistent_ship_ids
FROM bridges LEFT JOIN (
  SELECT bridge_id, ship_id, count(DISTINCT ship_type) AS types FROM log_near_bridges GROUP BY ALL)
  USING (bridge_id)
GROUP BY bridge_id
