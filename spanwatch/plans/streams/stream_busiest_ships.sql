-- uses: messages_by_push
SELECT minute_start,
  (row_number() OVER (PARTITION BY minute_start ORDER BY count(*) DESC, min(message_id)))::INT AS place,
  group_start AS push_start, ship_id, arg_min_null(ship_name, message_id) AS ship_name,
  count(*) AS updates
FROM (
  SELECT DISTINCT date_trunc('minute', received_at) AS minute_start, group_start
  FROM messages_by_push)
  JOIN messages_by_push USING (group_start)
WHERE received_at < minute_start + INTERVAL 1 MINUTE AND ship_id IS NOT NULL
GROUP BY minute_start, group_start, ship_id
QUALIFY place <= 3
