-- uses: observations, places_in_zones
WITH track AS (
  SELECT *, lag(observed_at) OVER (PARTITION BY ship_id ORDER BY observed_at) AS previous
  FROM observations),
inside AS (
  SELECT bridge_id, ship_id, observed_at, coalesce(observed_at - previous <= INTERVAL 30 MINUTE
    AND previous = lag(observed_at) OVER (PARTITION BY bridge_id, ship_id ORDER BY observed_at),
    false) AS continues
  FROM track JOIN places_in_zones USING (latitude, longitude)),
started AS (
  SELECT *, max(if(continues, NULL, observed_at))
    OVER (PARTITION BY bridge_id, ship_id ORDER BY observed_at) AS first_time
  FROM inside)
SELECT bridge_id, ship_id, first_time, max(observed_at) AS last_time, count(*) AS observations
FROM started
GROUP BY ALL
