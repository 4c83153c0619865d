WITH clock AS (SELECT max(ts_unix) + 5 AS as_of FROM positions WHERE ts_unix > 0 AND ts_unix < 4102444800)
SELECT lpad(CAST(((ts_unix % 86400 + 86400) % 86400) // 3600 AS VARCHAR), 2, '0') || ':00' AS hour,
  count(*) AS record_count, avg(altitude_km) AS avg_altitude, avg(velocity_kmh) AS avg_velocity
FROM positions, clock WHERE ts_unix > clock.as_of - 86400 GROUP BY 1 ORDER BY 1 DESC LIMIT 24
