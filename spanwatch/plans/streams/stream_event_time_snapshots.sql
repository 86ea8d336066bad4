-- uses: punctual_messages AS grouped_messages, complete_records
SELECT * RENAME (group_start AS window_start) FROM complete_records
