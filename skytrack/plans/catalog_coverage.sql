WITH clock AS (SELECT max(ts_unix) + 5 AS as_of FROM positions WHERE ts_unix > 0 AND ts_unix < 4102444800),
c AS (SELECT object_id AS id, object_name, object_kind, operator_code FROM object_catalog
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY listed_at DESC NULLS LAST, alt_min_km ASC NULLS LAST,
    alt_max_km ASC NULLS LAST, vel_min_kmh ASC NULLS LAST, vel_max_kmh ASC NULLS LAST, coalesce(object_name, '')) = 1),
s AS (SELECT id, count(*) AS fixes,
  max(ts_unix) FILTER (WHERE ts_unix > 0 AND ts_unix < 4102444800) AS last_ts FROM positions WHERE id IS NOT NULL GROUP BY id)
SELECT coalesce(c.id, s.id) AS id, c.object_name, c.object_kind, c.operator_code, c.id IS NOT NULL AS listed,
  s.id IS NOT NULL AS reporting, coalesce(s.fixes, 0) AS fixes, s.last_ts, clock.as_of - s.last_ts AS age_s,
  c.id IS NOT NULL AND coalesce(clock.as_of - s.last_ts > 86400, true) AS silent
FROM c FULL OUTER JOIN s ON c.id = s.id, clock
