-- uses: labelled_traffic
SELECT bridge_id, count(*) FILTER (bridge_status = 0) AS negatives,
  count(*) FILTER (bridge_status = 1) AS positives, negatives / nullif(positives, 0) AS ratio
FROM labelled_traffic
GROUP BY bridge_id
