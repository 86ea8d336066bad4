-- uses: read_history_csv
SELECT file_name, count(*) AS line_count,
  count(*) FILTER (status = 'ok') AS ok_lines,
  count(p.ship_id) AS already_stored,
  ok_lines - already_stored AS left_to_add,
  count(DISTINCT (h.ship_id, h.time)) FILTER (status = 'ok' AND p.ship_id IS NULL) AS keys_to_add
FROM backfill_lines JOIN read_history_csv h USING (line_id)
  LEFT JOIN vessel_positions p ON p.ship_id = h.ship_id AND p.time = h.time
GROUP BY file_name
