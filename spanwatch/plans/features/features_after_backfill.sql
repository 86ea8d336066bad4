-- A full rebuild of the feature table after the backfill.
-- uses: backfilled_positions AS positions, build_feature_table
SELECT * FROM build_feature_table
