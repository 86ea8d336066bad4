-- The positions with their time text read as a UTC instant.
SELECT ship_id, p.time AS time_text,
  CASE WHEN regexp_full_match(p.time,
      '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})? [+-]([01]\d|2[0-3])[0-5]\d UTC')
    AND NOT starts_with(p.time, '0000')
  THEN try_cast(left(p.time[:-11], 26) AS TIMESTAMP) - to_minutes(
    if(p.time[-9] = '-', -1, 1)
      * (try_cast(p.time[-8:-7] AS INT) * 60 + try_cast(p.time[-6:-5] AS INT)))
  END AS time,
  latitude, longitude, length, width, ship_type, ship_heading, ship_speed
FROM vessel_positions p
