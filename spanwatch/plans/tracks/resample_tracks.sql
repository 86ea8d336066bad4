-- uses: observations
WITH grid AS (
  SELECT ship_id, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, min(observed_at)),
    max(observed_at), INTERVAL 15 MINUTE)) AS time
  FROM observations
  GROUP BY ship_id)
SELECT g.*, o.* EXCLUDE ship_id
FROM grid g ASOF JOIN observations o ON g.ship_id = o.ship_id AND g.time <= o.observed_at
