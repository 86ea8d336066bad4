-- uses: folded_groups
SELECT * EXCLUDE (group_start, first_message_id, last_received_at) FROM folded_groups
