-- uses: judged_entries
SELECT bridge_id, count(*) AS entries, count(*) FILTER (prediction != outcome) AS errors,
  (entries - errors) / entries AS accuracy, errors / entries AS error_rate
FROM judged_entries
GROUP BY bridge_id
