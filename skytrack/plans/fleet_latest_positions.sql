SELECT record_id, id, ts_unix, ts_utc, latitude, longitude, altitude_km, velocity_kmh, visibility, ingested_at
FROM positions QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_unix DESC, record_id) = 1
