-- uses: log_near_bridges
SELECT bridge_id, ship_id, count(*) AS reports,
  min(instant) AS first_time, max(instant) AS last_time
FROM log_near_bridges
GROUP BY ALL
