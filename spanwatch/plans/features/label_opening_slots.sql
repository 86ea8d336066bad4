-- uses: bridge_events_to_utc
WITH grid AS (
  SELECT bridge_id, max(e.time) AS last_event, unnest(generate_series(
    time_bucket(INTERVAL 15 MINUTE, min(e.time)), max(e.time), INTERVAL 15 MINUTE)) AS time
  FROM bridge_events_to_utc e
  GROUP BY bridge_id)
SELECT bridge_id, time,
  EXISTS (FROM bridge_events_to_utc e WHERE e.bridge_id = g.bridge_id AND state = 1
    AND e.time BETWEEN g.time AND g.time + INTERVAL 30 MINUTE)::INT AS bridge_status,
  last_event >= time + INTERVAL 30 MINUTE AS is_final
FROM grid g
