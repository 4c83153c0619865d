WITH u AS (SELECT id, ts_unix, latitude, longitude FROM positions
  WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  QUALIFY row_number() OVER (PARTITION BY id, ts_unix ORDER BY record_id) = 1),
s AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_unix) AS n FROM u),
h AS (SELECT s.*, b.region_id, b.region_name FROM s JOIN region_boxes b ON s.latitude >= b.lat_lo AND s.latitude < b.lat_hi
  AND ((b.lon_lo IS NULL AND b.lon_hi IS NULL) OR (s.longitude >= b.lon_lo AND s.longitude < b.lon_hi))),
m AS (SELECT *, n - lag(n) OVER w = 1 AND ts_unix - lag(ts_unix) OVER w <= 60 AS goes_on FROM h
  WINDOW w AS (PARTITION BY id, region_id ORDER BY n)),
p AS (SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY id, region_id ORDER BY n) AS pass FROM m)
SELECT id, region_id, region_name, min(ts_unix) AS entered_ts, max(ts_unix) AS left_ts,
  max(ts_unix) - min(ts_unix) AS duration_s, count(*) AS fixes
FROM p GROUP BY id, region_id, region_name, pass
