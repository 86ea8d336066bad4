-- By the clock, summer time runs from 03:00 on the last Sunday of March to the same in October.
-- uses: build_feature_table, readable_state_changes, answered_state_changes
WITH civil AS (
  SELECT bridge_id, state, make_date(year(clock), 3, 31) AS march,
    make_date(year(clock), 10, 31) AS october,
    clock >= march - dayofweek(march)::INT + INTERVAL 3 HOUR
      AND clock < october - dayofweek(october)::INT + INTERVAL 3 HOUR AS is_summer,
    clock - to_hours(if(is_summer, 2, 1)) AS instant
  FROM (FROM readable_state_changes UNION ALL FROM answered_state_changes)
  WHERE clock >= DATE '2024-01-03')
SELECT bridge_id, time, bridge_status AS old_status,
  EXISTS (FROM civil e WHERE e.bridge_id = f.bridge_id AND state = 1
    AND instant BETWEEN time AND time + INTERVAL 30 MINUTE)::INT AS bridge_status,
  (SELECT max(instant) FROM civil e WHERE e.bridge_id = f.bridge_id) AS last_event_at
FROM build_feature_table f
