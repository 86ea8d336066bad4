-- uses: judged_entries
WITH cells AS (
  SELECT DISTINCT bridge_id, unnest(['open', 'open', 'closed', 'closed']) AS outcome,
    unnest(['open', 'closed', 'open', 'closed']) AS prediction
  FROM judged_entries)
SELECT bridge_id, outcome, prediction, count(datetime_from) AS entries
FROM cells LEFT JOIN judged_entries USING (bridge_id, outcome, prediction)
GROUP BY ALL
