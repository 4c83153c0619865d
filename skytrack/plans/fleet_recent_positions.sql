SELECT * FROM (
  SELECT record_id, id, latitude, longitude, altitude_km, velocity_kmh, ts_unix,
    CAST(row_number() OVER (PARTITION BY id ORDER BY ts_unix DESC, record_id) AS INTEGER) AS recency_rank
  FROM positions) WHERE recency_rank <= 100
