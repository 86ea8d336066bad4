-- The folded records that have size, type, heading and speed.
-- uses: folded_groups
SELECT * EXCLUDE (updates, first_message_id, last_received_at)
FROM folded_groups
WHERE length != 0 AND width != 0 AND ship_type != 0
  AND ship_heading IS NOT NULL AND ship_speed IS NOT NULL
