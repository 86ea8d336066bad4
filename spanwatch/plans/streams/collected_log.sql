-- The collector's records as they come back from its CSV log.
-- uses: collect_vessel_stream
SELECT row_number() OVER (ORDER BY push_start, ship_id) AS log_id,
  * EXCLUDE (push_start) REPLACE (
    nullif(ship_name, '') AS ship_name, nullif(time, '') AS time,
    nullif(destination, '') AS destination)
FROM collect_vessel_stream
