SELECT record_id, id, ts_unix, ts_utc, latitude, longitude, altitude_km, velocity_kmh, visibility, ingested_at
FROM positions ORDER BY ts_unix DESC, id ASC NULLS LAST, record_id LIMIT 1
