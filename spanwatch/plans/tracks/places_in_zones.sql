-- Each distinct place of a position under every zone that holds it, with bearing and distances.
-- uses: positions
WITH corners AS (
  SELECT bridge_id, vertices, unnest(vertices) AS a, generate_subscripts(vertices, 1) AS i
  FROM bridges
  WHERE len(vertices) >= 3
    AND len([v FOR v IN vertices IF NOT isnan(v.lon + v.lat)]) = len(vertices)),
edges AS (SELECT bridge_id, a, vertices[i % len(vertices) + 1] AS b FROM corners),
sides AS (
  SELECT *, (b.lon - a.lon) * (latitude - a.lat) - (b.lat - a.lat) * (longitude - a.lon) AS side
  FROM (SELECT DISTINCT latitude, longitude FROM positions WHERE isfinite(latitude + longitude))
    JOIN edges ON latitude BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)),
inside AS (
  SELECT bridge_id, latitude, longitude
  FROM sides
  GROUP BY bridge_id, latitude, longitude
  HAVING NOT bool_or(side = 0 AND longitude BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon))
    AND count(*) FILTER ((a.lat > latitude) != (b.lat > latitude)
      AND longitude - a.lon < (b.lon - a.lon) * (latitude - a.lat) / (b.lat - a.lat)) % 2 = 1),
angles AS (
  SELECT i.*, radians(i.latitude) AS ship, radians(b.latitude) AS bridge,
    radians(b.latitude - i.latitude) AS north, radians(b.longitude - i.longitude) AS east,
    sin(east / 2) ^ 2 + cos(ship) * cos(radians(i.longitude)) * sin(north / 2) ^ 2 AS legacy
  FROM inside i JOIN bridges b USING (bridge_id))
SELECT bridge_id, latitude, longitude,
  degrees(atan2(sin(east) * cos(bridge),
    cos(ship) * sin(bridge) - sin(ship) * cos(bridge) * cos(east))) AS bearing,
  12742000 * asin(sqrt(if(legacy BETWEEN 0 AND 1, legacy, NULL))) AS legacy_m,
  12742000 * asin(sqrt(greatest(0, least(1,
    sin(north / 2) ^ 2 + cos(ship) * cos(bridge) * sin(east / 2) ^ 2)))) AS true_m
FROM angles
