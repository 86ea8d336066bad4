-- uses: messages_by_push AS grouped_messages, complete_records
SELECT * RENAME (group_start AS push_start) FROM complete_records
