-- The ships without exactly one type, with their types in order of first appearance.
SELECT ship_id, count(ship_type) AS type_count, list(ship_type ORDER BY first_seen) AS ship_types
FROM (SELECT ship_id, ship_type, min(log_id) AS first_seen FROM vessel_log GROUP BY ALL)
GROUP BY ship_id
HAVING type_count != 1
