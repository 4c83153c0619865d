WITH clock AS (SELECT max(ts_unix) + 5 AS as_of FROM positions WHERE ts_unix > 0 AND ts_unix < 4102444800),
a AS (SELECT count(*) AS total_records, max(ts_unix) AS latest_ts,
  count(*) FILTER (WHERE ts_unix > clock.as_of - 60) AS recent_records,
  count(*) FILTER (WHERE ts_unix > clock.as_of - 3600) AS window_records,
  avg(altitude_km) FILTER (WHERE ts_unix > clock.as_of - 3600) AS avg_altitude,
  avg(velocity_kmh) FILTER (WHERE ts_unix > clock.as_of - 3600) AS avg_velocity,
  min(altitude_km) FILTER (WHERE ts_unix > clock.as_of - 3600) AS min_altitude,
  max(altitude_km) FILTER (WHERE ts_unix > clock.as_of - 3600) AS max_altitude,
  min(ts_unix) FILTER (WHERE ts_unix > clock.as_of - 3600) AS oldest_ts,
  max(ts_unix) FILTER (WHERE ts_unix > clock.as_of - 3600) AS newest_ts,
  count(*) FILTER (WHERE ts_unix < clock.as_of - 86400) AS expired_rows,
  any_value(clock.as_of) AS as_of FROM positions, clock),
d AS (SELECT *, coalesce(as_of - latest_ts, 999999) AS data_age,
  coalesce(as_of - latest_ts, 999999) < 15 AS data_fresh,
  recent_records > 0 AS producer_active,
  CASE WHEN oldest_ts = 0 OR newest_ts = 0 THEN 1 ELSE newest_ts - oldest_ts END AS duration_s FROM a)
SELECT total_records, latest_ts, data_age, data_fresh, recent_records, producer_active, window_records,
  avg_altitude, avg_velocity, min_altitude, max_altitude, oldest_ts, newest_ts, duration_s, CASE WHEN duration_s = 0 THEN 0.0 ELSE window_records / duration_s END AS records_per_second,
  coalesce(avg_altitude BETWEEN 400 AND 420, false) AS altitude_ok,
  coalesce(avg_velocity BETWEEN 27000 AND 28500, false) AS velocity_ok,
  expired_rows, producer_active AND data_fresh AND total_records > 0 AS all_healthy
FROM d
