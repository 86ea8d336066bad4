-- Each log row under every bridge whose watch box holds it.
-- uses: timed_log
SELECT bridge_id, l.*
FROM timed_log l JOIN bridges
  ON l.latitude BETWEEN min_latitude AND max_latitude
  AND l.longitude BETWEEN min_longitude AND max_longitude
