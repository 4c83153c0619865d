SELECT record_id, id, latitude, longitude, altitude_km, velocity_kmh, ts_unix,
  CAST(row_number() OVER (ORDER BY ts_unix DESC, id ASC NULLS LAST, record_id) AS INTEGER) AS recency_rank
FROM positions ORDER BY ts_unix DESC, id ASC NULLS LAST, record_id LIMIT 50
