-- The four newest entries of each bridge.
SELECT bridge_id, row_number()
    OVER (PARTITION BY bridge_id ORDER BY datetime_from DESC, datetime_to DESC)::INT AS place,
  datetime_from, datetime_to, prediction, outcome
FROM bridge_predictions
QUALIFY place <= 4
