-- uses: timed_log
SELECT log_id, rule_name, ship_id
FROM (
  SELECT log_id, ship_id,
    coalesce(t.length, 0) = 0 AS length,
    coalesce(t.width, 0) = 0 AS width,
    coalesce(t.ship_type, 0) = 0 AS ship_type,
    coalesce(isnan(t.ship_heading), true) AS ship_heading,
    coalesce(isnan(t.ship_speed), true) AS ship_speed,
    instant IS NULL AS time,
    NOT coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS position,
    EXISTS (FROM vessel_log later
      WHERE later.ship_id = t.ship_id AND later.time = t.time AND later.log_id > t.log_id
    ) AS repeated_key
  FROM timed_log t)
UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (log_id, ship_id))))
WHERE is_broken
