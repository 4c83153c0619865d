WITH clock AS (SELECT max(ts_unix) + 5 AS as_of FROM positions WHERE ts_unix > 0 AND ts_unix < 4102444800), bounds AS (SELECT object_id AS id, alt_min_km, alt_max_km, vel_min_kmh, vel_max_kmh FROM object_catalog
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY listed_at DESC NULLS LAST, alt_min_km ASC NULLS LAST,
    alt_max_km ASC NULLS LAST, vel_min_kmh ASC NULLS LAST, vel_max_kmh ASC NULLS LAST) = 1),
a AS (SELECT id, count(*) AS total_records, max(ts_unix) AS latest_ts,
  count(*) FILTER (WHERE ts_unix > clock.as_of - 60) AS recent_records,
  count(*) FILTER (WHERE ts_unix > clock.as_of - 3600) AS window_records,
  avg(altitude_km) FILTER (WHERE ts_unix > clock.as_of - 3600) AS avg_altitude,
  avg(velocity_kmh) FILTER (WHERE ts_unix > clock.as_of - 3600) AS avg_velocity,
  min(altitude_km) FILTER (WHERE ts_unix > clock.as_of - 3600) AS min_altitude,
  max(altitude_km) FILTER (WHERE ts_unix > clock.as_of - 3600) AS max_altitude,
  min(ts_unix) FILTER (WHERE ts_unix > clock.as_of - 3600) AS oldest_ts,
  max(ts_unix) FILTER (WHERE ts_unix > clock.as_of - 3600) AS newest_ts,
  count(*) FILTER (WHERE ts_unix < clock.as_of - 86400) AS expired_rows,
  any_value(clock.as_of) AS as_of FROM positions, clock GROUP BY id),
d AS (SELECT *, coalesce(as_of - latest_ts, 999999) AS data_age,
  coalesce(as_of - latest_ts, 999999) < 15 AS data_fresh,
  recent_records > 0 AS producer_active,
  CASE WHEN oldest_ts = 0 OR newest_ts = 0 THEN 1 ELSE newest_ts - oldest_ts END AS duration_s FROM a),
e AS (SELECT d.*, CASE WHEN b.alt_min_km IS NOT NULL AND b.alt_max_km IS NOT NULL THEN b.alt_min_km ELSE 400.0 END AS alt_min_km,
  CASE WHEN b.alt_min_km IS NOT NULL AND b.alt_max_km IS NOT NULL THEN b.alt_max_km ELSE 420.0 END AS alt_max_km,
  CASE WHEN b.vel_min_kmh IS NOT NULL AND b.vel_max_kmh IS NOT NULL THEN b.vel_min_kmh ELSE 27000.0 END AS vel_min_kmh,
  CASE WHEN b.vel_min_kmh IS NOT NULL AND b.vel_max_kmh IS NOT NULL THEN b.vel_max_kmh ELSE 28500.0 END AS vel_max_kmh FROM d LEFT JOIN bounds b ON d.id = b.id)
SELECT id, total_records, latest_ts, data_age, data_fresh, recent_records, producer_active, window_records,
  avg_altitude, avg_velocity, CASE WHEN duration_s = 0 THEN 0.0 ELSE window_records / duration_s END AS records_per_second,
  coalesce(avg_altitude BETWEEN alt_min_km AND alt_max_km, false) AS altitude_ok,
  coalesce(avg_velocity BETWEEN vel_min_kmh AND vel_max_kmh, false) AS velocity_ok,
  expired_rows, producer_active AND data_fresh AND total_records > 0 AS all_healthy
FROM e
