-- uses: collected_log AS vessel_log, explore_vessel_log, validate_log_rows
SELECT *,
  (SELECT count(DISTINCT log_id) FROM validate_log_rows v WHERE v.ship_id = s.ship_id)
    AS failing_rows,
  (SELECT count(DISTINCT time) FROM vessel_log l WHERE l.ship_id = s.ship_id) AS restored_rows
FROM explore_vessel_log s
