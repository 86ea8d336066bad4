-- The ten ships with the most log rows.
SELECT row_number() OVER (ORDER BY count(*) DESC, ship_id)::INT AS place,
  ship_id, count(*) AS reports
FROM vessel_log
GROUP BY ship_id
QUALIFY place <= 10
