-- The gapless traffic series with its labels.
-- uses: slot_traffic_features, label_events
SELECT *, EXISTS (FROM label_events e WHERE e.bridge_id = s.bridge_id AND state = 1
  AND e.time BETWEEN s.time AND s.time + INTERVAL 30 MINUTE)::INT AS bridge_status
FROM slot_traffic_features s
