-- uses: ships_in_slots_causal AS ships_in_slots, build_feature_table
SELECT * FROM build_feature_table f
WHERE EXISTS (FROM label_events e
  WHERE e.bridge_id = f.bridge_id AND e.time >= f.time + INTERVAL 30 MINUTE)
