-- uses: complete_records
SELECT * EXCLUDE (group_start, first_message_id),
  ship_id IN (SELECT ship_id FROM complete_records) AS is_complete
FROM folded_groups
