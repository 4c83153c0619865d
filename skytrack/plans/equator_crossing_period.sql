WITH r AS (SELECT id, ts_unix, latitude,
  lag(latitude) OVER (PARTITION BY id ORDER BY ts_unix, record_id) AS prev_lat
  FROM positions WHERE latitude IS NOT NULL),
c AS (SELECT id, ts_unix FROM r WHERE latitude >= 0 AND prev_lat < 0),
g AS (SELECT id, ts_unix - lag(ts_unix) OVER (PARTITION BY id ORDER BY ts_unix) AS gap FROM c),
agg AS (SELECT id, count(*) AS crossings, count(*) FILTER (WHERE gap <= 21600) AS gaps,
  median(gap) FILTER (WHERE gap <= 21600) / 60.0 AS period_min FROM g GROUP BY id),
ids AS (SELECT DISTINCT id FROM positions)
SELECT ids.id, coalesce(agg.crossings, 0) AS crossings, coalesce(agg.gaps, 0) AS gaps, agg.period_min
FROM ids LEFT JOIN agg ON ids.id IS NOT DISTINCT FROM agg.id
