-- The messages grouped by ten minutes of arrival time.
-- uses: flatten_messages
SELECT *, time_bucket(INTERVAL 10 MINUTE, received_at) AS group_start FROM flatten_messages
