SELECT record_id, id, ts_unix, ts_utc, latitude, longitude, altitude_km, velocity_kmh, visibility, ingested_at,
  CAST(floor(ts_unix / 86400) AS BIGINT) AS event_day FROM positions
