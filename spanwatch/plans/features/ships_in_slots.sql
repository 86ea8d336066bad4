-- The resampled rows in zones, with the legacy flags.
-- uses: resample_tracks, places_in_zones
SELECT bridge_id, time, ship_id, width, length,
  coalesce(ship_speed > 0 AND NOT isnan(ship_speed), false) AS is_moving,
  coalesce(abs(ship_heading - bearing) <= 10, false) AS is_towards,
  coalesce(legacy_m < 1000, false) AS is_near,
  coalesce(ship_type = 36 OR ship_type BETWEEN 70 AND 88, false) AS is_larger
FROM resample_tracks JOIN places_in_zones USING (latitude, longitude)
