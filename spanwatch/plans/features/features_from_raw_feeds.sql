-- uses: collected_positions AS positions, load_bridge_feeds AS label_events, build_feature_table
SELECT * FROM build_feature_table
