-- Reports and ships by bins of 10 metres of length and 2 of width.
SELECT (floor(length / 10) * 10)::INT AS length_from, (floor(width / 2) * 2)::INT AS width_from,
  count(*) AS reports, count(DISTINCT ship_id) AS ships
FROM vessel_log
WHERE length IS NOT NULL AND width IS NOT NULL
GROUP BY ALL
