-- What the collector leaves in an empty positions table.
-- uses: collect_vessel_stream
SELECT * EXCLUDE (push_start, ship_name, destination, eta_day, eta_hour, eta_minute, eta_month)
FROM collect_vessel_stream
WHERE time != ''
QUALIFY push_start = max(push_start) OVER (PARTITION BY ship_id, time)
