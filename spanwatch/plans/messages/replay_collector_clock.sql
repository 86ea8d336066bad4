-- uses: flatten_messages
WITH RECURSIVE instants AS (SELECT DISTINCT received_at FROM flatten_messages),
successors AS MATERIALIZED (
  SELECT a.received_at, b.received_at AS next_tick
  FROM instants a ASOF JOIN instants b ON a.received_at + INTERVAL 60 SECOND <= b.received_at),
ticks(tick_no, received_at) AS (
  SELECT 0::BIGINT, min(received_at) FROM instants
  UNION ALL
  SELECT tick_no + 1, next_tick FROM ticks JOIN successors USING (received_at)),
closings AS (
  SELECT min(message_id) AS message_id, tick_no
  FROM ticks JOIN flatten_messages USING (received_at)
  WHERE tick_no > 0 AND tick_no % 10 = 0
  GROUP BY tick_no),
numbered AS (
  SELECT *, 1 + count(tick_no) OVER (ORDER BY received_at, message_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS push_no
  FROM flatten_messages LEFT JOIN closings USING (message_id))
SELECT push_no, arg_max(message_id, tick_no) AS closing_message_id, max(received_at) AS closed_at,
  count(*) AS updates, count(DISTINCT ship_id) AS ships
FROM numbered
GROUP BY push_no
HAVING count(tick_no) = 1
