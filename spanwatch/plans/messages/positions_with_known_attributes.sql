-- uses: flatten_messages
SELECT message_id, ship_id, time, latitude, longitude, ship_heading, ship_speed,
  coalesce(last_value(if(is_named, ship_name, NULL) IGNORE NULLS) OVER so_far,
    first_value(ship_name IGNORE NULLS) OVER so_far) AS ship_name,
  coalesce(last_value(nullif(ship_type, 0) IGNORE NULLS) OVER so_far,
    min(ship_type) OVER so_far) AS ship_type,
  coalesce(last_value(nullif(length, 0) IGNORE NULLS) OVER so_far,
    min(length) OVER so_far) AS length,
  coalesce(last_value(nullif(width, 0) IGNORE NULLS) OVER so_far,
    min(width) OVER so_far) AS width
FROM (
  SELECT *,
    regexp_matches(ship_name, '[^\pZ\t-\r\x85]') AND NOT contains(ship_name, '@') AS is_named
  FROM flatten_messages)
WHERE ship_id IS NOT NULL
WINDOW so_far AS (PARTITION BY ship_id ORDER BY message_id)
QUALIFY ship_heading IS NOT NULL OR ship_speed IS NOT NULL
