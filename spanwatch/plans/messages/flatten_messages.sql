-- One ship record per readable message.
WITH documents AS (
  SELECT message_id, received_at, if(json_valid(message_json), message_json, NULL)::JSON AS j
  FROM ais_messages),
bodies AS (
  SELECT *,
    [k FOR k IN ['ShipStaticData', 'AidsToNavigationReport', 'PositionReport',
      'StandardClassBPositionReport', 'ExtendedClassBPositionReport', 'StaticDataReport',
      'LongRangeAisBroadcastMessage'] IF list_contains(json_keys(j, '$.Message'), k)][1] AS kind,
    json_extract(j, '$.Message.' || kind || if(kind = 'StaticDataReport', '.ReportB', '')) AS body
  FROM documents
  WHERE json_type(j, '$.MessageType') = 'VARCHAR'),
parts AS (
  SELECT *,
    if(list_has_all(json_keys(j, '$.MetaData'),
      ['MMSI', 'ShipName', 'latitude', 'longitude', 'time_utc']), j -> '$.MetaData', NULL) AS meta,
    if(kind = 'ShipStaticData', body, NULL) AS voyage,
    if(regexp_matches(kind, 'Static|Aids|Extended'), body -> '$.Dimension', NULL) AS size,
    CASE WHEN regexp_matches(kind, 'ShipStatic|Aids|Extended') THEN body
      WHEN regexp_matches(kind, 'StaticDataReport|LongRange')
      THEN json_object('Type', body -> '$.ShipType') END AS typed,
    if(kind LIKE '%PositionReport', body, NULL) AS steered,
    if(kind IN ('PositionReport', 'StandardClassBPositionReport'), body, NULL) AS moved
  FROM bodies)
SELECT message_id, received_at, j ->> '$.MessageType' AS message_type,
  if(json_type(meta, '$.MMSI') LIKE '%BIGINT',
    try_cast(meta ->> '$.MMSI' AS BIGINT), NULL) AS ship_id,
  if(json_type(meta, '$.ShipName') = 'VARCHAR', meta ->> '$.ShipName', NULL) AS ship_name,
  if(json_type(meta, '$.latitude') != 'VARCHAR',
    try_cast(meta ->> '$.latitude' AS DOUBLE), NULL) AS latitude,
  if(json_type(meta, '$.longitude') != 'VARCHAR',
    try_cast(meta ->> '$.longitude' AS DOUBLE), NULL) AS longitude,
  if(json_type(meta, '$.time_utc') = 'VARCHAR', meta ->> '$.time_utc', NULL) AS time,
  if(json_type(size, '$.A') LIKE '%BIGINT', try_cast(size ->> '$.A' AS INT), NULL) AS dim_a,
  if(json_type(size, '$.B') LIKE '%BIGINT', try_cast(size ->> '$.B' AS INT), NULL) AS dim_b,
  if(json_type(size, '$.C') LIKE '%BIGINT', try_cast(size ->> '$.C' AS INT), NULL) AS dim_c,
  if(json_type(size, '$.D') LIKE '%BIGINT', try_cast(size ->> '$.D' AS INT), NULL) AS dim_d,
  try(dim_a + dim_b) AS length,
  try(dim_c + dim_d) AS width,
  if(json_type(voyage, '$.Eta.Day') LIKE '%BIGINT',
    try_cast(voyage ->> '$.Eta.Day' AS INT), NULL) AS eta_day,
  if(json_type(voyage, '$.Eta.Hour') LIKE '%BIGINT',
    try_cast(voyage ->> '$.Eta.Hour' AS INT), NULL) AS eta_hour,
  if(json_type(voyage, '$.Eta.Minute') LIKE '%BIGINT',
    try_cast(voyage ->> '$.Eta.Minute' AS INT), NULL) AS eta_minute,
  if(json_type(voyage, '$.Eta.Month') LIKE '%BIGINT',
    try_cast(voyage ->> '$.Eta.Month' AS INT), NULL) AS eta_month,
  if(json_type(voyage, '$.Destination') = 'VARCHAR',
    voyage ->> '$.Destination', NULL) AS destination,
  if(json_type(typed, '$.Type') LIKE '%BIGINT',
    try_cast(typed ->> '$.Type' AS INT), NULL) AS ship_type,
  if(json_type(steered, '$.TrueHeading') != 'VARCHAR',
    try_cast(steered ->> '$.TrueHeading' AS DOUBLE), NULL) AS ship_heading,
  if(json_type(moved, '$.Sog') != 'VARCHAR',
    try_cast(moved ->> '$.Sog' AS DOUBLE), NULL) AS ship_speed
FROM parts
