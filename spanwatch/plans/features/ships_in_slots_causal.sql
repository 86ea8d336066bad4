-- The causally resampled rows in zones, with the true flags.
-- uses: resample_tracks_causal, places_in_zones
SELECT bridge_id, time, ship_id, width, length,
  coalesce(ship_speed > 0 AND NOT isnan(ship_speed), false) AS is_moving,
  coalesce(ship_heading >= 0 AND ship_heading < 360
    AND abs((ship_heading - bearing + 540) % 360 - 180) <= 10, false) AS is_towards,
  true_m < 1000 AS is_near,
  coalesce(ship_type = 36 OR ship_type BETWEEN 70 AND 88, false) AS is_larger
FROM resample_tracks_causal JOIN places_in_zones USING (latitude, longitude)
