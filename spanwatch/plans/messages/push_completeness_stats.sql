-- uses: messages_by_push AS grouped_messages, complete_records
SELECT *, (SELECT count(*) FROM complete_records WHERE group_start = push_start) AS complete_ships
FROM (
  SELECT time_bucket(INTERVAL 10 MINUTE, a.received_at) AS push_start, count(*) AS received,
    count(message_type) AS updates, updates - count(ship_id) AS anonymous,
    count(DISTINCT ship_id) AS ships
  FROM ais_messages a LEFT JOIN grouped_messages USING (message_id)
  GROUP BY push_start)
