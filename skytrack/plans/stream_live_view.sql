WITH l AS (SELECT id, ts_unix, latitude, longitude FROM positions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_unix DESC) = 1)
SELECT p.id, any_value(l.ts_unix) AS latest_ts, any_value(l.latitude) AS latest_latitude, any_value(l.longitude) AS latest_longitude,
  count(*) AS total_records, min(altitude_km) AS min_alt, max(altitude_km) AS max_alt, avg(altitude_km) AS avg_alt,
  avg(velocity_kmh) AS avg_vel, stddev_pop(altitude_km) AS stddev_alt, stddev_pop(velocity_kmh) AS stddev_vel,
  min(p.ts_unix) AS first_record
FROM positions p JOIN l ON p.id = l.id GROUP BY p.id
