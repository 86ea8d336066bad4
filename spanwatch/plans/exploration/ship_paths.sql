-- uses: timed_log
WITH points AS (
  SELECT *, row_number() OVER (PARTITION BY ship_id ORDER BY instant, log_id) AS point_no
  FROM timed_log
  WHERE instant IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  QUALIFY count(*) OVER (PARTITION BY ship_id) >= 2)
SELECT ship_id, ceil(point_no / 250)::INT AS piece_no,
  list({time: instant, latitude: latitude, longitude: longitude} ORDER BY point_no) AS path
FROM points
GROUP BY ALL
