-- uses: messages_by_push
SELECT minute_start, group_start AS push_start, count(*) AS updates,
  count(DISTINCT ship_id) AS ships
FROM (
  SELECT DISTINCT date_trunc('minute', received_at) AS minute_start, group_start
  FROM messages_by_push)
  JOIN messages_by_push USING (group_start)
WHERE received_at < minute_start + INTERVAL 1 MINUTE
GROUP BY ALL
