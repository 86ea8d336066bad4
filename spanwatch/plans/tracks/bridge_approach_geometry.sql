-- uses: places_in_zones
SELECT bridge_id, ship_id, time, bearing AS bearing_deg, legacy_m AS distance_m,
  coalesce(ship_speed > 0 AND NOT isnan(ship_speed), false) AS is_moving,
  coalesce(abs(ship_heading - bearing) <= 10, false) AS is_towards,
  coalesce(legacy_m < 1000, false) AS is_near,
  coalesce(ship_type = 36 OR ship_type BETWEEN 70 AND 88, false) AS is_larger
FROM vessel_positions JOIN places_in_zones USING (latitude, longitude)
