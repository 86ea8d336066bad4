-- uses: places_in_zones
SELECT bridge_id, ship_id, time, latitude, longitude
FROM vessel_positions JOIN places_in_zones USING (latitude, longitude)
