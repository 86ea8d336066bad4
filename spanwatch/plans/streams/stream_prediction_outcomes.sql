-- uses: entry_windows, bridge_events_to_utc
SELECT w.bridge_id, datetime_from, datetime_to, prediction,
  count(e.time) AS openings, min(e.time) AS first_opening
FROM entry_windows w LEFT JOIN (FROM bridge_events_to_utc WHERE state = 1) e
  ON e.bridge_id = w.bridge_id AND e.time BETWEEN window_start AND window_end
WHERE window_start IS NOT NULL AND window_end IS NOT NULL
GROUP BY ALL
