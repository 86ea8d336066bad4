-- uses: flatten_messages
SELECT ship_id, histogram(message_type)::MAP(VARCHAR, BIGINT) AS type_counts, count(*) AS updates
FROM flatten_messages
WHERE ship_id IS NOT NULL
GROUP BY ship_id
