-- uses: flatten_messages
SELECT message_id, received_at, message_json
FROM ais_messages ANTI JOIN flatten_messages USING (message_id)
