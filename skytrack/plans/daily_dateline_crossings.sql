WITH w AS (SELECT id, ts_unix, longitude,
  lag(longitude) OVER (PARTITION BY id ORDER BY ts_unix, record_id) AS prev_lon FROM positions)
SELECT id, ts_unix - ((ts_unix % 86400 + 86400) % 86400) AS day_start, count(*) AS fixes,
  count(*) FILTER (WHERE coalesce(CASE WHEN (longitude IS NOT NULL AND NOT isnan(longitude)) AND (prev_lon IS NOT NULL AND NOT isnan(prev_lon)) THEN abs(longitude - prev_lon) > 180 END, false)) AS crossings
FROM w GROUP BY 1, 2
