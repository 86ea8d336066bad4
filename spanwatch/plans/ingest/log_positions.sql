-- The last log row of every key, in the columns of the positions table.
SELECT * EXCLUDE (log_id, ship_name, destination, eta_day, eta_hour, eta_minute, eta_month)
FROM vessel_log
WHERE time IS NOT NULL
QUALIFY log_id = max(log_id) OVER (PARTITION BY ship_id, time)
