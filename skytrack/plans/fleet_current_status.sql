WITH f AS (SELECT * FROM positions WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_unix DESC) = 1),
s AS (SELECT id, count(*) AS total_records, (max(ts_unix) - min(ts_unix)) / 60.0 AS uptime_min FROM positions
  WHERE id IS NOT NULL GROUP BY id)
SELECT p.id, p.record_id, p.ts_unix, p.latitude, p.longitude, p.altitude_km, p.velocity_kmh,
  coalesce(
  (SELECT b.region_name FROM region_boxes b
    WHERE p.latitude >= b.lat_lo AND p.latitude < b.lat_hi
      AND ((b.lon_lo IS NULL AND b.lon_hi IS NULL)
           OR (p.longitude IS NOT NULL AND NOT isnan(p.longitude) AND p.longitude >= b.lon_lo AND p.longitude < b.lon_hi))
    ORDER BY b.region_id LIMIT 1),
  CASE WHEN p.latitude IS NOT NULL AND NOT isnan(p.latitude)
        AND EXISTS (SELECT 1 FROM region_boxes b WHERE p.latitude >= b.lat_lo AND p.latitude < b.lat_hi)
       THEN 'Ocean' ELSE 'Unknown' END) AS region,
  CASE WHEN (p.latitude IS NOT NULL AND NOT isnan(p.latitude)) THEN CASE WHEN p.latitude >= 0 THEN 'North' ELSE 'South' END END AS ns,
  CASE WHEN (p.longitude IS NOT NULL AND NOT isnan(p.longitude)) THEN CASE WHEN p.longitude >= 0 THEN 'East' ELSE 'West' END END AS ew,
  coalesce(p.visibility = 'daylight', false) AS is_day, p.velocity_kmh / 3.6 AS speed_ms,
  s.total_records, s.uptime_min, s.uptime_min / 92.68 AS orbits_completed, s.uptime_min / 92.68 * 40075 AS ground_track_km
FROM f p JOIN s ON p.id = s.id
