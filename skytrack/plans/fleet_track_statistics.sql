SELECT id, count(*) AS total_records, min(altitude_km) AS min_alt, max(altitude_km) AS max_alt, avg(altitude_km) AS avg_alt,
  avg(velocity_kmh) AS avg_vel, min(ts_unix) AS first_record, max(ts_unix) AS last_record,
  stddev_pop(altitude_km) AS stddev_alt, stddev_pop(velocity_kmh) AS stddev_vel FROM positions GROUP BY id
