-- uses: labelled_traffic
WITH lagged AS (
  SELECT *,
    lag(COLUMNS('.*(boats|average|ship).*'), 1) OVER series AS '\0_lag1',
    lag(COLUMNS('.*(boats|average|ship).*'), 2) OVER series AS '\0_lag2',
    lag(COLUMNS('.*(boats|average|ship).*'), 3) OVER series AS '\0_lag3',
    lag(COLUMNS('.*(boats|average|ship).*'), 4) OVER series AS '\0_lag4',
    lag(COLUMNS('.*(boats|average|ship).*'), 5) OVER series AS '\0_lag5'
  FROM labelled_traffic
  WINDOW series AS (PARTITION BY bridge_id ORDER BY time))
SELECT COLUMNS(lambda name: name NOT LIKE '%_lag_'),
  COLUMNS('^moving_boats_count_lag'),
  COLUMNS('^unique_boats_count_lag'),
  COLUMNS('^boats_moving_towards_bridge_count_lag'),
  COLUMNS('^average_width_lag'),
  COLUMNS('^average_length_lag'),
  COLUMNS('^boats_closer_than_1km_lag'),
  COLUMNS('^larger_ship_count_lag')
FROM lagged
WHERE COLUMNS(*) IS NOT NULL
