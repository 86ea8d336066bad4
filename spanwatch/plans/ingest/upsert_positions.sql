-- uses: log_positions
SELECT l.*, CASE WHEN p.ship_id IS NULL THEN 'inserted'
  WHEN l IS DISTINCT FROM p THEN 'updated' ELSE 'unchanged' END AS action
FROM log_positions l LEFT JOIN vessel_positions p ON l.ship_id = p.ship_id AND l.time = p.time
UNION ALL
SELECT *, 'unchanged' FROM vessel_positions ANTI JOIN log_positions USING (ship_id, time)
