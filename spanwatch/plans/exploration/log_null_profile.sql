-- Type, filled count and null count of the log columns.
WITH counts AS (
  SELECT count(*) AS log_rows, {
    kind: typeof(first(COLUMNS(* EXCLUDE log_id))),
    filled: count(COLUMNS(* EXCLUDE log_id)),
    nans: count(if(isnan(try_cast(COLUMNS(* EXCLUDE log_id) AS DOUBLE)), 1, NULL))}
  FROM vessel_log)
SELECT column_name,
  CASE c.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(c.kind) END
    AS data_type,
  c.filled - if(c.kind = 'DOUBLE', c.nans, 0) AS filled_count, log_rows - filled_count AS null_count
FROM counts UNPIVOT (c FOR column_name IN (COLUMNS(* EXCLUDE log_rows)))
