-- Each ship's extent, padded by 0.01 degrees.
SELECT ship_id, count(*) AS points,
  min(latitude) - 0.01 AS min_latitude, max(latitude) + 0.01 AS max_latitude,
  min(longitude) - 0.01 AS min_longitude, max(longitude) + 0.01 AS max_longitude
FROM vessel_log
WHERE NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY ship_id
