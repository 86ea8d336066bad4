-- uses: punctual_messages AS positions, places_in_zones
SELECT bridge_id, time_bucket(INTERVAL 15 MINUTE, sent_at) AS time, count(*) AS messages,
  count(DISTINCT ship_id) AS ships,
  count(DISTINCT ship_id) FILTER (ship_speed > 0 AND NOT isnan(ship_speed)) AS moving_ships
FROM positions JOIN places_in_zones USING (latitude, longitude)
GROUP BY 1, 2
