-- The elements of the status service's answers that have a state and a real clock time.
WITH elements AS (
  SELECT bridge_id, unnest(json_extract(if(json_valid(feed_json), feed_json, '[]'), '$[*]')) AS e
  FROM bridge_feeds)
SELECT bridge_id, try_cast(e ->> '$.formatted_time' AS TIMESTAMP) AS clock,
  try_cast(e ->> '$.state' AS INT) AS state
FROM elements
WHERE json_type(e, '$.state') LIKE '%BIGINT' AND state IS NOT NULL
  AND strftime(clock, '%Y-%m-%d %H:%M:%S') = (e ->> '$.formatted_time')
