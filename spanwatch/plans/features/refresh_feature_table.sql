-- uses: features_after_backfill, build_feature_table
SELECT f.*, CASE WHEN s.time IS NULL THEN 'inserted'
  WHEN f IS DISTINCT FROM s THEN 'updated' ELSE 'unchanged' END AS action
FROM features_after_backfill f
  LEFT JOIN build_feature_table s ON f.bridge_id = s.bridge_id AND f.time = s.time
UNION ALL
SELECT *, 'stale' FROM build_feature_table ANTI JOIN features_after_backfill USING (bridge_id, time)
