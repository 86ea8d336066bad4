-- uses: resample_tracks
SELECT ship_id, count(*) AS slots,
  count(*) FILTER (ahead >= 900) AS borrowed_slots,
  count(*) FILTER (ahead > 1800) AS beyond_horizon_slots,
  max(ahead) AS max_lookahead_seconds, avg(ahead) AS mean_lookahead_seconds
FROM (SELECT ship_id, (epoch_us(observed_at) - epoch_us(time)) / 1e6 AS ahead FROM resample_tracks)
GROUP BY ship_id
