-- uses: timed_log
SELECT ship_id, log_id, instant AS time, ship_name, latitude, longitude,
  ship_type, ship_heading, ship_speed
FROM timed_log
WHERE instant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ship_id ORDER BY instant DESC, log_id) = 1
