WITH u AS (SELECT id, ts_unix, radians(latitude) AS lat, radians(longitude) AS lon FROM positions
  WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND ts_unix >= 1 AND ts_unix < 2147483648),
c AS (SELECT CAST(a.r AS INT) AS cell_lat, CAST(b.r AS INT) AS cell_lon, radians(a.r + 0.5) AS lat, radians(b.r + 0.5) AS lon
  FROM range(-90, 90) a(r), range(-180, 180) b(r)),
v AS (SELECT cell_lat, cell_lon, id, ts_unix FROM u JOIN c ON c.lat BETWEEN u.lat - radians(4.51) AND u.lat + radians(4.51)
  AND sin(u.lat) * sin(c.lat) + cos(u.lat) * cos(c.lat) * cos(u.lon - c.lon) >= cos(radians(500.0::DOUBLE / 111))),
g AS (SELECT cell_lat, cell_lon, ts_unix - lag(ts_unix) OVER (PARTITION BY cell_lat, cell_lon ORDER BY ts_unix) AS gap
  FROM (SELECT DISTINCT cell_lat, cell_lon, ts_unix FROM v)),
t AS (SELECT cell_lat, cell_lon, count(*) AS fixes, count(DISTINCT id) AS objects, max(ts_unix) AS last_ts FROM v GROUP BY 1, 2),
m AS (SELECT cell_lat, cell_lon, max(gap) AS longest_gap_s FROM g GROUP BY 1, 2)
SELECT cell_lat, cell_lon, coalesce(fixes, 0) AS fixes, coalesce(objects, 0) AS objects, last_ts, longest_gap_s
FROM c LEFT JOIN t USING (cell_lat, cell_lon) LEFT JOIN m USING (cell_lat, cell_lon)
