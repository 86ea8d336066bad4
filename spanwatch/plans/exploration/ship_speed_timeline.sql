-- uses: timed_log
SELECT log_id, ship_id, row_number() OVER track AS point_no, instant AS time,
  (epoch_us(instant) - epoch_us(min(instant) OVER track)) / 1e6 AS elapsed_seconds, ship_speed
FROM timed_log
WHERE instant IS NOT NULL
WINDOW track AS (PARTITION BY ship_id ORDER BY instant, log_id)
