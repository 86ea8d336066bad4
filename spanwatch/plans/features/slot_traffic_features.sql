-- uses: ships_in_slots
WITH grid AS (
  SELECT bridge_id, unnest(generate_series(min(time), max(time), INTERVAL 15 MINUTE)) AS time
  FROM ships_in_slots
  GROUP BY bridge_id)
SELECT bridge_id, time,
  count(*) FILTER (is_moving) AS moving_boats_count,
  count(DISTINCT ship_id) AS unique_boats_count,
  count(*) FILTER (is_towards) AS boats_moving_towards_bridge_count,
  avg(width) AS average_width,
  avg(length) AS average_length,
  count(*) FILTER (is_near) AS boats_closer_than_1km,
  count(*) FILTER (is_larger) AS larger_ship_count
FROM grid LEFT JOIN ships_in_slots USING (bridge_id, time)
GROUP BY ALL
