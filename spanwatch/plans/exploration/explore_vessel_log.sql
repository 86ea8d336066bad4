-- uses: log_near_bridges
SELECT ship_id, count(*) AS reports, min(instant) AS first_time, max(instant) AS last_time,
  count(DISTINCT ship_type) AS type_count,
  count(DISTINCT eta_day || '/' || eta_hour || '/' || eta_minute || '/' || eta_month) AS eta_count,
  (SELECT count(DISTINCT bridge_id) FROM log_near_bridges n WHERE n.ship_id = l.ship_id)
    AS bridges_near
FROM timed_log l
GROUP BY ship_id
