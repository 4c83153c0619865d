SELECT id, idx, altitude_km, velocity_kmh, ts_unix FROM (
  SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY ts_unix DESC, record_id) - 1 AS INTEGER) AS idx,
    altitude_km, velocity_kmh, ts_unix FROM positions) WHERE idx < 100
