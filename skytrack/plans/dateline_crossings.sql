WITH w AS (SELECT record_id, id, ts_unix, longitude,
  lag(longitude) OVER (PARTITION BY id ORDER BY ts_unix, record_id) AS prev_lon FROM positions)
SELECT record_id, id, ts_unix, longitude, coalesce(CASE WHEN (longitude IS NOT NULL AND NOT isnan(longitude)) AND (prev_lon IS NOT NULL AND NOT isnan(prev_lon)) THEN abs(longitude - prev_lon) > 180 END, false) AS crossed FROM w
