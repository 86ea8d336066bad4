-- The log with the instant of each readable time.
SELECT *,
  CASE WHEN regexp_full_match(time,
      '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})? [+-]([01]\d|2[0-3])[0-5]\d UTC')
    AND NOT starts_with(time, '0000')
  THEN try_cast(left(time[:-11], 26) AS TIMESTAMP) - to_minutes(
    if(time[-9] = '-', -1, 1) * (try_cast(time[-8:-7] AS INT) * 60 + try_cast(time[-6:-5] AS INT)))
  END AS instant
FROM vessel_log
