-- uses: messages_by_push AS grouped_messages, folded_groups
SELECT group_start AS push_start,
  row_number()
    OVER (PARTITION BY group_start ORDER BY updates DESC, first_message_id)::INT AS place,
  updates, * EXCLUDE (group_start, updates, first_message_id, last_received_at)
FROM folded_groups
QUALIFY place <= 10
