-- uses: collect_vessel_stream
SELECT * EXCLUDE (precedence, push_start) FROM (
  SELECT * EXCLUDE (ship_name, destination, eta_day, eta_hour, eta_minute, eta_month),
    if(hour(push_start) IN (6, 7), 'backfill', 'collector') AS origin,
    if(origin = 'collector', 1, 3) AS precedence
  FROM collect_vessel_stream WHERE time != ''
  UNION ALL BY NAME
  SELECT *, 'stored' AS origin, 2 AS precedence FROM vessel_positions)
QUALIFY row_number() OVER (PARTITION BY ship_id, time ORDER BY precedence, push_start DESC) = 1
