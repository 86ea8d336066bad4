-- uses: initial_history_load
SELECT * FROM initial_history_load ANTI JOIN vessel_positions USING (ship_id, time)
