-- uses: messages_by_push
SELECT group_start AS push_start,
  row_number()
    OVER (PARTITION BY group_start ORDER BY count(*) DESC, min(message_id))::INT AS place,
  ship_id, first(ship_name ORDER BY message_id) AS ship_name, count(*) AS updates
FROM messages_by_push
WHERE ship_id IS NOT NULL
GROUP BY group_start, ship_id
QUALIFY place <= 3
