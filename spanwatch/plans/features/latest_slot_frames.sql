-- uses: build_feature_table
SELECT bridge_id, time, 5 AS lag_count, time - INTERVAL 75 MINUTE AS history_from,
  strftime(time, '%Y-%m-%d %H:%M:%S.%f +0000') AS datetime_from,
  strftime(time + INTERVAL 30 MINUTE, '%Y-%m-%d %H:%M:%S.%f +0000') AS datetime_to,
  if(bridge_status = 1, 'open', 'closed') AS outcome
FROM build_feature_table
QUALIFY time = max(time) OVER (PARTITION BY bridge_id)
