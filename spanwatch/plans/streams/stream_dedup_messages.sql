-- Within one batch, the copy with the lowest id survives.
-- uses: punctual_messages
SELECT ship_id, sent_at AS time, message_id, message_type, latitude, longitude
FROM punctual_messages
QUALIFY message_id = min(message_id) OVER (PARTITION BY ship_id, sent_at)
