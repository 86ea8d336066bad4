-- CSV can't tell empty text from null. Every other value comes back as it was.
SELECT * EXCLUDE log_id REPLACE (
  nullif(ship_name, '') AS ship_name, nullif(time, '') AS time,
  nullif(destination, '') AS destination)
FROM vessel_log
