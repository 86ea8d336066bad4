-- The positions table after the backfill.
-- uses: backfill_missing_positions
SELECT * FROM vessel_positions UNION ALL SELECT * FROM backfill_missing_positions
