-- One record per group and ship: each column's last valid value, else its first.
-- uses: grouped_messages
SELECT group_start, ship_id,
  coalesce(arg_max(ship_name, message_id) FILTER (is_named), arg_min(ship_name, message_id))
    AS ship_name,
  arg_max(latitude, message_id) AS latitude,
  arg_max(longitude, message_id) AS longitude,
  arg_max(time, message_id) AS time,
  coalesce(arg_max(dim_a, message_id) FILTER (dim_a != 0), min(dim_a)) AS dim_a,
  coalesce(arg_max(dim_b, message_id) FILTER (dim_b != 0), min(dim_b)) AS dim_b,
  coalesce(arg_max(dim_c, message_id) FILTER (dim_c != 0), min(dim_c)) AS dim_c,
  coalesce(arg_max(dim_d, message_id) FILTER (dim_d != 0), min(dim_d)) AS dim_d,
  coalesce(arg_max(length, message_id) FILTER (length != 0), min(length)) AS length,
  coalesce(arg_max(width, message_id) FILTER (width != 0), min(width)) AS width,
  arg_max(eta_day, message_id) AS eta_day,
  arg_max(eta_hour, message_id) AS eta_hour,
  arg_max(eta_minute, message_id) AS eta_minute,
  arg_max(eta_month, message_id) AS eta_month,
  arg_max(destination, message_id) AS destination,
  coalesce(arg_max(ship_type, message_id) FILTER (ship_type != 0), min(ship_type)) AS ship_type,
  arg_max(ship_heading, message_id) AS ship_heading,
  arg_max(ship_speed, message_id) AS ship_speed,
  count(*) AS updates, min(message_id) AS first_message_id, max(received_at) AS last_received_at
FROM (
  SELECT *,
    regexp_matches(ship_name, '[^\pZ\t-\r\x85]') AND NOT contains(ship_name, '@') AS is_named
  FROM grouped_messages)
WHERE ship_id IS NOT NULL
GROUP BY group_start, ship_id
