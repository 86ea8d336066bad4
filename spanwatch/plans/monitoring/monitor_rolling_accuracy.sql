-- uses: entry_windows
WITH timed AS (
  FROM entry_windows WHERE prediction IN ('open', 'closed') AND outcome IN ('open', 'closed'))
SELECT a.bridge_id, a.datetime_from, a.datetime_to, count(*) AS entries,
  avg((b.prediction = b.outcome)::INT) AS accuracy
FROM timed a JOIN timed b ON a.bridge_id = b.bridge_id
  AND b.window_start > a.window_start - INTERVAL 7 DAY AND b.window_start <= a.window_start
GROUP BY ALL
