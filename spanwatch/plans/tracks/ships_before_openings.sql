-- uses: parse_position_times, bridge_events_to_utc
WITH near AS MATERIALIZED (
  SELECT bridge_id, ship_id, time, 12742000 * asin(sqrt(greatest(0, least(1,
    sin(radians(b.latitude - p.latitude) / 2) ^ 2 + cos(radians(b.latitude))
      * cos(radians(p.latitude)) * sin(radians(b.longitude - p.longitude) / 2) ^ 2)))) AS metres
  FROM (FROM parse_position_times WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) p
    JOIN bridges b ON p.latitude BETWEEN b.latitude - 0.1 AND b.latitude + 0.1
  WHERE metres < 1000)
SELECT e.bridge_id, e.time AS opened_at, ship_id, count(*) AS reports, min(metres) AS min_distance_m
FROM bridge_events_to_utc e JOIN near n
  ON e.bridge_id = n.bridge_id AND n.time BETWEEN e.time - INTERVAL 30 MINUTE AND e.time
WHERE state = 1
GROUP BY ALL
