-- uses: read_history_csv
SELECT * EXCLUDE (line_id, status, ship_name, destination, eta_day, eta_hour, eta_minute, eta_month)
FROM read_history_csv
WHERE status = 'ok'
QUALIFY line_id = max(line_id) OVER (PARTITION BY ship_id, time)
