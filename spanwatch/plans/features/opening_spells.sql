-- uses: bridge_events_to_utc
WITH instants AS (
  SELECT bridge_id, time, min(state) AS state FROM bridge_events_to_utc GROUP BY ALL)
SELECT o.bridge_id, o.time AS opened_at, n.time AS ended_at,
  CASE WHEN n.state = 0 THEN 'closing' WHEN n.state = 1 THEN 'opening'
    WHEN n.state IS NOT NULL THEN 'fault' END AS ended_by,
  (epoch_us(n.time) - epoch_us(o.time)) / 1e6 AS open_seconds
FROM bridge_events_to_utc o
  ASOF LEFT JOIN instants n ON o.bridge_id = n.bridge_id AND o.time < n.time
WHERE o.state = 1
