-- The log rows of ships without exactly one type.
SELECT log_id, ship_id, ship_name, time, ship_type, length, width
FROM vessel_log
QUALIFY count(DISTINCT ship_type) OVER (PARTITION BY ship_id) != 1
