WITH f AS (SELECT * FROM positions ORDER BY ts_unix DESC, id ASC NULLS LAST, record_id LIMIT 1),
s AS (SELECT count(*) AS total_records, (max(ts_unix) - min(ts_unix)) / 60.0 AS uptime_min FROM positions)
SELECT f.record_id, f.id, f.ts_unix, f.latitude, f.longitude, f.altitude_km, f.velocity_kmh,
  CASE WHEN NOT (f.latitude IS NOT NULL AND NOT isnan(f.latitude)) THEN 'Unknown'
  WHEN f.latitude >= -90 AND f.latitude < -60 THEN 'Antarctica'
  WHEN f.latitude >= -60 AND f.latitude < -30 THEN 'Southern Ocean'
  WHEN f.latitude >= -30 AND f.latitude < 0 THEN CASE
    WHEN f.longitude >= -180 AND f.longitude < -90 THEN 'South America'
    WHEN f.longitude >= -90 AND f.longitude < 20 THEN 'South America / Atlantic'
    WHEN f.longitude >= 20 AND f.longitude < 60 THEN 'Africa / Indian Ocean'
    WHEN f.longitude >= 60 AND f.longitude < 180 THEN 'Australia / Pacific'
    ELSE 'Ocean' END
  WHEN f.latitude >= 0 AND f.latitude < 30 THEN CASE
    WHEN f.longitude >= -180 AND f.longitude < -90 THEN 'Pacific Ocean'
    WHEN f.longitude >= -90 AND f.longitude < -20 THEN 'Central America / Caribbean'
    WHEN f.longitude >= -20 AND f.longitude < 20 THEN 'Atlantic Ocean'
    WHEN f.longitude >= 20 AND f.longitude < 60 THEN 'Africa / Middle East'
    WHEN f.longitude >= 60 AND f.longitude < 100 THEN 'Indian Ocean'
    WHEN f.longitude >= 100 AND f.longitude < 180 THEN 'Southeast Asia / Pacific'
    ELSE 'Ocean' END
  WHEN f.latitude >= 30 AND f.latitude < 60 THEN CASE
    WHEN f.longitude >= -180 AND f.longitude < -120 THEN 'North Pacific'
    WHEN f.longitude >= -120 AND f.longitude < -60 THEN 'North America'
    WHEN f.longitude >= -60 AND f.longitude < 0 THEN 'North Atlantic'
    WHEN f.longitude >= 0 AND f.longitude < 40 THEN 'Europe'
    WHEN f.longitude >= 40 AND f.longitude < 80 THEN 'Central Asia'
    WHEN f.longitude >= 80 AND f.longitude < 140 THEN 'East Asia'
    WHEN f.longitude >= 140 AND f.longitude < 180 THEN 'North Pacific'
    ELSE 'Ocean' END
  WHEN f.latitude >= 60 AND f.latitude < 90 THEN 'Arctic Ocean / Northern regions'
  ELSE 'Unknown' END AS region,
  CASE WHEN (f.latitude IS NOT NULL AND NOT isnan(f.latitude)) THEN CASE WHEN f.latitude >= 0 THEN 'North' ELSE 'South' END END AS ns,
  CASE WHEN (f.longitude IS NOT NULL AND NOT isnan(f.longitude)) THEN CASE WHEN f.longitude >= 0 THEN 'East' ELSE 'West' END END AS ew,
  coalesce(f.visibility = 'daylight', false) AS is_day, f.velocity_kmh / 3.6 AS speed_ms, 6371 + f.altitude_km AS radius_km,
  s.total_records, s.uptime_min, s.uptime_min / 92.68 AS orbits_completed, s.uptime_min / 92.68 * 40075 AS ground_track_km
FROM f, s
