-- The events that labels are made from, unless a statement names others.
-- uses: bridge_events_to_utc
SELECT * FROM bridge_events_to_utc
