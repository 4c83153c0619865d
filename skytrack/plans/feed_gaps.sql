WITH d AS (SELECT DISTINCT id, ts_unix FROM positions WHERE id IS NOT NULL),
w AS (SELECT id, lag(ts_unix) OVER (PARTITION BY id ORDER BY ts_unix) AS gap_start, ts_unix AS gap_end FROM d)
SELECT id, gap_start, gap_end, gap_end - gap_start AS gap_seconds FROM w WHERE gap_end - gap_start > 60
