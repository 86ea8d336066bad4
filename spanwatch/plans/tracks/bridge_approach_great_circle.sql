-- uses: places_in_zones
SELECT bridge_id, ship_id, time, (bearing + 360) % 360 AS bearing_deg, true_m AS distance_m,
  coalesce(ship_heading >= 0 AND ship_heading < 360
    AND abs((ship_heading - bearing + 540) % 360 - 180) <= 10, false) AS is_towards,
  true_m < 1000 AS is_near
FROM vessel_positions JOIN places_in_zones USING (latitude, longitude)
