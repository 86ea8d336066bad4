-- The state changes that have a state and a real clock time.
SELECT bridge_id, try_cast(formatted_time AS TIMESTAMP) AS clock, state
FROM bridge_events
WHERE state IS NOT NULL AND year(clock) > 0
  AND strftime(clock, '%Y-%m-%d %H:%M:%S') = formatted_time
