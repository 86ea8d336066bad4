-- uses: bridge_approach_geometry, bridge_approach_great_circle
SELECT bridge_id, flag_name,
  count(*) FILTER (legacy AND actual) AS both_set,
  count(*) FILTER (legacy AND NOT actual) AS legacy_only,
  count(*) FILTER (NOT legacy AND actual) AS true_only,
  count(*) FILTER (NOT legacy AND NOT actual) AS neither_set
FROM (
  SELECT bridge_id, unnest(['is_near', 'is_towards']) AS flag_name,
    unnest([l.is_near, l.is_towards]) AS legacy, unnest([t.is_near, t.is_towards]) AS actual
  FROM bridge_approach_geometry l
    JOIN bridge_approach_great_circle t USING (bridge_id, ship_id, time))
GROUP BY ALL
