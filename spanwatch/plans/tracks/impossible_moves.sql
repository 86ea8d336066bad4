-- A jump is longer than 100 metres plus the way that a ship makes at 100 knots.
-- uses: observations
WITH steps AS (
  SELECT ship_id, latitude, longitude, lag(latitude) OVER track AS from_latitude,
    lag(longitude) OVER track AS from_longitude,
    (epoch_us(observed_at) - epoch_us(lag(observed_at) OVER track)) / 3.6e9 AS step_hours
  FROM observations
  WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
  WINDOW track AS (PARTITION BY ship_id ORDER BY observed_at)),
measured AS (
  SELECT ship_id, 12742000 * asin(sqrt(least(1,
    sin(radians(latitude - from_latitude) / 2) ^ 2 + cos(radians(latitude))
      * cos(radians(from_latitude)) * sin(radians(longitude - from_longitude) / 2) ^ 2))) AS metres,
    if(metres > 100 + step_hours * 185200, metres, NULL) AS jump_m
  FROM steps
  WHERE step_hours IS NOT NULL)
SELECT ship_id, count(*) AS moves, count(jump_m) AS jumps, max(jump_m) AS longest_jump_m
FROM measured
GROUP BY ship_id
HAVING jumps > 0
