-- uses: readable_state_changes
SELECT bridge_id, clock + INTERVAL 1 HOUR AS time, state, count(*) AS copies
FROM readable_state_changes
GROUP BY ALL
