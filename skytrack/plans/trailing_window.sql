WITH clock AS (SELECT max(ts_unix) + 5 AS as_of FROM positions WHERE ts_unix > 0 AND ts_unix < 4102444800)
SELECT p.record_id, p.id, p.ts_unix, p.ts_utc, p.latitude, p.longitude, p.altitude_km, p.velocity_kmh, p.visibility, p.ingested_at
FROM positions p, clock WHERE p.ts_unix > clock.as_of - 3600
