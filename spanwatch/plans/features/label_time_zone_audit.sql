-- By the clock, summer time runs from 03:00 on the last Sunday of March to the same in October.
-- uses: readable_state_changes
WITH readings AS (
  SELECT bridge_id, make_date(year(clock), 3, 31) AS march,
    make_date(year(clock), 10, 31) AS october,
    clock >= march - dayofweek(march)::INT + INTERVAL 3 HOUR
      AND clock < october - dayofweek(october)::INT + INTERVAL 3 HOUR AS is_summer,
    unnest([true, false]) AS is_fixed,
    unnest([clock + INTERVAL 1 HOUR, clock - to_hours(if(is_summer, 2, 1))]) AS time
  FROM readable_state_changes
  WHERE state = 1),
nearby AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, time) - to_minutes(unnest([0, 15, 30])) AS slot
  FROM readings),
positive AS (
  SELECT bridge_id, slot, bool_or(is_fixed) AS fixed, bool_or(NOT is_fixed) AS civil
  FROM nearby
  WHERE time <= slot + INTERVAL 30 MINUTE
  GROUP BY ALL)
SELECT bridge_id, count(*) FILTER (fixed) AS fixed_slots, count(*) FILTER (civil) AS civil_slots,
  count(*) FILTER (fixed AND civil) AS common_slots
FROM positive
GROUP BY ALL
