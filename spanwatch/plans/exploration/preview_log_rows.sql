-- The five oldest log rows.
SELECT * FROM vessel_log ORDER BY log_id LIMIT 5
