-- uses: log_near_bridges, most_reported_ships
SELECT log_id, ship_id, instant AS time, ship_name, latitude, longitude, ship_speed,
  coalesce((SELECT list(bridge_id ORDER BY bridge_id) FROM log_near_bridges n
    WHERE n.log_id = l.log_id), []) AS near_bridge_ids
FROM timed_log l
WHERE ship_id = (SELECT ship_id FROM most_reported_ships WHERE place = 1)
