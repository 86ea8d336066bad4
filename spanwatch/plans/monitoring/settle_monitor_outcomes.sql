-- uses: entry_windows, bridge_events_to_utc
WITH known AS (
  SELECT *,
    window_start IS NOT NULL AND EXISTS (FROM bridge_events_to_utc e
      WHERE e.bridge_id = w.bridge_id AND e.time >= window_end) AS is_settled,
    if(EXISTS (FROM bridge_events_to_utc e WHERE e.bridge_id = w.bridge_id AND state = 1
      AND e.time BETWEEN window_start AND window_end), 'open', 'closed') AS seen
  FROM entry_windows w)
SELECT bridge_id, datetime_from, datetime_to, prediction,
  if(is_settled, seen, known.outcome) AS outcome,
  is_settled, is_settled AND seen != known.outcome AS was_changed
FROM known
