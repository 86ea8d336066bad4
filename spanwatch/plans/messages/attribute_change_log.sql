-- uses: flatten_messages
WITH sent AS (
  SELECT *, if(attribute = 'ship_name',
    regexp_matches(new_value, '[^\pZ\t-\r\x85]') AND NOT contains(new_value, '@'),
    new_value != '0') AS accepted
  FROM (
    SELECT message_id, ship_id, COLUMNS('ship_name|ship_type|length|width|dim_')::VARCHAR
    FROM flatten_messages WHERE ship_id IS NOT NULL)
  UNPIVOT (new_value FOR attribute IN (COLUMNS(* EXCLUDE (message_id, ship_id)))))
SELECT message_id, attribute, ship_id,
  coalesce(last_value(if(accepted, new_value, NULL) IGNORE NULLS) OVER earlier,
    first_value(new_value) OVER earlier) AS old_value,
  new_value, accepted
FROM sent
WINDOW earlier AS (PARTITION BY ship_id, attribute ORDER BY message_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY old_value != new_value
