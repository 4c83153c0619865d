SELECT id, (max(ts_unix) - min(ts_unix)) / 60.0 AS uptime_min,
  (max(ts_unix) - min(ts_unix)) / 60.0 / 92.68 AS orbits_completed,
  (max(ts_unix) - min(ts_unix)) / 60.0 / 92.68 * 40075 AS ground_track_km
FROM positions GROUP BY id
