SELECT id, count(*) AS n_points, min(ts_unix) AS first_ts, max(ts_unix) AS last_ts,
  regr_slope(altitude_km, CAST(ts_unix - 1700000000 AS DOUBLE)) * 86400.0 AS slope_km_per_day, regr_r2(altitude_km, CAST(ts_unix - 1700000000 AS DOUBLE)) AS r2,
  coalesce(regr_slope(altitude_km, CAST(ts_unix - 1700000000 AS DOUBLE)) * 86400.0 <= -0.05, false) AS decaying
FROM positions
WHERE id IS NOT NULL AND altitude_km IS NOT NULL AND NOT isnan(altitude_km) AND ts_unix > 0 AND ts_unix < 4102444800
GROUP BY id HAVING count(*) >= 2
