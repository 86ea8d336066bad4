-- uses: log_positions AS positions, slot_traffic_features
SELECT * FROM slot_traffic_features
