-- The ten senders with the most messages.
SELECT row_number() OVER (ORDER BY count(*) DESC, sender_id)::INT AS place,
  sender_id, count(*) AS messages
FROM ais_messages
WHERE sender_id IS NOT NULL
GROUP BY sender_id
QUALIFY place <= 10
