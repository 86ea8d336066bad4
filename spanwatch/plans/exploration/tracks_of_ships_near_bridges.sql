-- uses: log_near_bridges
SELECT log_id, ship_id,
  row_number() OVER (PARTITION BY ship_id ORDER BY time NULLS LAST, log_id) AS point_no,
  regexp_extract(time, '^[^.]*') AS short_time, latitude, longitude, ship_name
FROM vessel_log
WHERE ship_id IN (SELECT ship_id FROM log_near_bridges)
