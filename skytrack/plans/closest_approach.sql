WITH u AS (SELECT id, ts_unix, (6371 + altitude_km) * cos(radians(latitude)) * cos(radians(longitude)) AS x,
    (6371 + altitude_km) * cos(radians(latitude)) * sin(radians(longitude)) AS y, (6371 + altitude_km) * sin(radians(latitude)) AS z
  FROM positions WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND altitude_km IS NOT NULL AND NOT isnan(altitude_km) AND ts_unix >= 1 AND ts_unix < 2147483648)
SELECT a.id, b.id AS other_id, a.ts_unix, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) AS distance_km
FROM u a JOIN u b ON a.ts_unix = b.ts_unix AND a.id <> b.id
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY distance_km, a.ts_unix, b.id) = 1
