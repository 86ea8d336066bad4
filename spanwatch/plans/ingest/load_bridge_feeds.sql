-- uses: bridge_events_to_utc, answered_state_changes
SELECT bridge_id, time, state, bool_and(from_feed) AS is_new
FROM (
  SELECT bridge_id, time, state, false AS from_feed FROM bridge_events_to_utc
  UNION ALL
  SELECT bridge_id, clock + INTERVAL 1 HOUR, state, true FROM answered_state_changes
  WHERE clock::DATE BETWEEN DATE '2024-01-03' AND DATE '2025-12-31')
GROUP BY ALL
