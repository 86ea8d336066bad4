-- uses: log_positions, timed_log, parse_position_times
WITH instants AS (
  SELECT time AS text, instant FROM timed_log
  UNION SELECT time_text, time FROM parse_position_times)
SELECT date_trunc('hour', instant) AS hour_start,
  count(*) FILTER (p.ship_id IS NULL) AS log_only,
  count(*) FILTER (l.ship_id IS NULL) AS store_only,
  count(*) FILTER (l IS NOT DISTINCT FROM p) AS matching,
  count(*) FILTER (l.ship_id = p.ship_id AND l IS DISTINCT FROM p) AS differing
FROM log_positions l FULL JOIN vessel_positions p ON l.ship_id = p.ship_id AND l.time = p.time
  JOIN instants ON text = coalesce(l.time, p.time)
WHERE instant IS NOT NULL
GROUP BY hour_start
