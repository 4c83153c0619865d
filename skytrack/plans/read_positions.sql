SELECT record_id, id, ts_unix, ts_utc, latitude, longitude, altitude_km, velocity_kmh, visibility, ingested_at FROM positions
