SELECT id, ts_unix - ((ts_unix % 3600 + 3600) % 3600) AS hour_start, count(*) AS record_count,
  avg(altitude_km) AS avg_altitude, avg(velocity_kmh) AS avg_velocity, min(ts_unix) AS min_ts, max(ts_unix) AS max_ts
FROM positions GROUP BY 1, 2
