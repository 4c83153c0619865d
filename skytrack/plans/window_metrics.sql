WITH clock AS (SELECT max(ts_unix) + 5 AS as_of FROM positions WHERE ts_unix > 0 AND ts_unix < 4102444800),
m AS (SELECT id, count(*) AS record_count, avg(altitude_km) AS avg_altitude, avg(velocity_kmh) AS avg_velocity,
  min(altitude_km) AS min_altitude, max(altitude_km) AS max_altitude, min(ts_unix) AS oldest_ts, max(ts_unix) AS newest_ts FROM positions, clock WHERE ts_unix > clock.as_of - 3600 GROUP BY id)
SELECT id, record_count, avg_altitude, avg_velocity, min_altitude, max_altitude, oldest_ts, newest_ts,
  CASE WHEN oldest_ts = 0 OR newest_ts = 0 THEN 1 ELSE newest_ts - oldest_ts END AS duration_s,
  CASE WHEN (CASE WHEN oldest_ts = 0 OR newest_ts = 0 THEN 1 ELSE newest_ts - oldest_ts END) = 0 THEN 0.0
       ELSE record_count / (CASE WHEN oldest_ts = 0 OR newest_ts = 0 THEN 1 ELSE newest_ts - oldest_ts END) END AS records_per_second
FROM m
