WITH clock AS (SELECT max(ts_unix) + 5 AS as_of FROM positions WHERE ts_unix > 0 AND ts_unix < 4102444800), bounds AS (SELECT object_id AS id, alt_min_km, alt_max_km, vel_min_kmh, vel_max_kmh FROM object_catalog
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY listed_at DESC NULLS LAST, alt_min_km ASC NULLS LAST,
    alt_max_km ASC NULLS LAST, vel_min_kmh ASC NULLS LAST, vel_max_kmh ASC NULLS LAST) = 1),
m AS (SELECT id, avg(altitude_km) AS avg_altitude, avg(velocity_kmh) AS avg_velocity
      FROM positions, clock WHERE ts_unix > clock.as_of - 3600 GROUP BY id),
e AS (SELECT m.id, m.avg_altitude, m.avg_velocity, CASE WHEN b.alt_min_km IS NOT NULL AND b.alt_max_km IS NOT NULL THEN b.alt_min_km ELSE 400.0 END AS alt_min_km,
  CASE WHEN b.alt_min_km IS NOT NULL AND b.alt_max_km IS NOT NULL THEN b.alt_max_km ELSE 420.0 END AS alt_max_km,
  CASE WHEN b.vel_min_kmh IS NOT NULL AND b.vel_max_kmh IS NOT NULL THEN b.vel_min_kmh ELSE 27000.0 END AS vel_min_kmh,
  CASE WHEN b.vel_min_kmh IS NOT NULL AND b.vel_max_kmh IS NOT NULL THEN b.vel_max_kmh ELSE 28500.0 END AS vel_max_kmh FROM m LEFT JOIN bounds b ON m.id = b.id)
SELECT id, avg_altitude, avg_velocity, alt_min_km, alt_max_km, vel_min_kmh, vel_max_kmh,
  coalesce(avg_altitude BETWEEN alt_min_km AND alt_max_km, false) AS altitude_ok,
  coalesce(avg_velocity BETWEEN vel_min_kmh AND vel_max_kmh, false) AS velocity_ok
FROM e
