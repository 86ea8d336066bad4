-- Each history line with its status and typed record.
WITH split AS (
  SELECT line_id, line_text,
    [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
      FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS texts
  FROM backfill_lines),
numeric AS (
  SELECT *,
    [if(regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL) FOR t IN texts] AS numbers
  FROM split),
whole AS (SELECT *, [if(n = floor(n), texts[i], NULL) FOR n, i IN numbers] AS wholes FROM numeric),
typed AS (
  SELECT line_id,
    try_cast(wholes[1] AS BIGINT) AS ship_id,
    texts[2] AS ship_name,
    numbers[3] AS latitude,
    numbers[4] AS longitude,
    texts[5] AS time,
    try_cast(wholes[6] AS INT) AS dim_a,
    try_cast(wholes[7] AS INT) AS dim_b,
    try_cast(wholes[8] AS INT) AS dim_c,
    try_cast(wholes[9] AS INT) AS dim_d,
    try_cast(wholes[10] AS INT) AS length,
    try_cast(wholes[11] AS INT) AS width,
    try_cast(wholes[12] AS INT) AS eta_day,
    try_cast(wholes[13] AS INT) AS eta_hour,
    try_cast(wholes[14] AS INT) AS eta_minute,
    try_cast(wholes[15] AS INT) AS eta_month,
    texts[16] AS destination,
    try_cast(wholes[17] AS INT) AS ship_type,
    numbers[18] AS ship_heading,
    numbers[19] AS ship_speed
  FROM whole),
statuses AS (
  SELECT line_id, CASE
    WHEN line_text = '' THEN 'blank'
    WHEN regexp_matches(line_text, '^(ship_id|"ship_id")(,|$)') THEN 'header'
    WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){19}')
      OR list_count(texts) != filled THEN 'malformed'
    WHEN texts[1] IS NULL OR texts[5] IS NULL THEN 'no_key'
    ELSE 'ok' END AS status
  FROM split JOIN (
    SELECT line_id, list_count([unpack(COLUMNS(* EXCLUDE line_id)::VARCHAR)]) AS filled FROM typed)
    USING (line_id))
SELECT s.*, t.* EXCLUDE line_id
FROM statuses s LEFT JOIN typed t ON s.line_id = t.line_id AND s.status = 'ok'
