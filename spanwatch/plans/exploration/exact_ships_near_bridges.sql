-- The exact counts that `approx_distinct_ships` estimates.
-- uses: parse_position_times
SELECT bridge_id, coalesce(day, 'all') AS scope, count(*) AS reports,
  count(DISTINCT ship_id) AS ships
FROM (SELECT *, strftime(time, '%Y-%m-%d') AS day FROM parse_position_times) p JOIN bridges
  ON p.latitude BETWEEN min_latitude AND max_latitude
  AND p.longitude BETWEEN min_longitude AND max_longitude
WHERE time IS NOT NULL
GROUP BY GROUPING SETS ((bridge_id), (bridge_id, day))
