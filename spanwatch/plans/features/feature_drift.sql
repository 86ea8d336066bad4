-- uses: build_feature_table, features_from_raw_feeds
WITH figures AS (
  UNPIVOT (
    SELECT bridge_id, is_later, COLUMNS('(_count|_width|_length|_1km)$')::DOUBLE
    FROM (
      SELECT *, false AS is_later FROM build_feature_table
      UNION ALL
      SELECT *, true FROM features_from_raw_feeds))
  ON COLUMNS(* EXCLUDE (bridge_id, is_later)) INTO NAME column_name VALUE figure)
SELECT bridge_id, column_name,
  count(*) FILTER (NOT is_later) AS earlier_count, count(*) FILTER (is_later) AS later_count,
  avg(figure) FILTER (NOT is_later) AS earlier_mean, avg(figure) FILTER (is_later) AS later_mean,
  if(count(DISTINCT figure) FILTER (NOT is_later) > 1,
    (later_mean - earlier_mean) / stddev_samp(figure) FILTER (NOT is_later), NULL) AS shift
FROM figures
GROUP BY bridge_id, column_name
