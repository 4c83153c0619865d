WITH s AS (SELECT id, record_id, ts_unix, longitude FROM positions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_unix DESC, record_id) <= 100),
f AS (SELECT id, ts_unix, longitude, lag(longitude) OVER (PARTITION BY id ORDER BY ts_unix, record_id) AS prev_lon FROM s)
SELECT id, CAST(count(*) AS INTEGER) AS sample_rows,
  CAST(count(*) FILTER (WHERE coalesce(CASE WHEN (longitude IS NOT NULL AND NOT isnan(longitude)) AND (prev_lon IS NOT NULL AND NOT isnan(prev_lon)) THEN abs(longitude - prev_lon) > 180 END, false)) AS INTEGER) AS crossings,
  CASE WHEN count(*) >= 10 AND count(*) FILTER (WHERE coalesce(CASE WHEN (longitude IS NOT NULL AND NOT isnan(longitude)) AND (prev_lon IS NOT NULL AND NOT isnan(prev_lon)) THEN abs(longitude - prev_lon) > 180 END, false)) >= 1
       THEN (max(ts_unix) - min(ts_unix)) / 60.0 ELSE 92.68 END AS period_min
FROM f GROUP BY id
