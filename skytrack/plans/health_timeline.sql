WITH clock AS (SELECT max(ts_unix) + 5 AS as_of FROM positions WHERE ts_unix > 0 AND ts_unix < 4102444800),
ticks AS (SELECT t AS tick_ts FROM clock, range(CAST(ceil((as_of - 7 * 86400) / 300.0) * 300 AS BIGINT), as_of + 1, 300) r(t)),
held AS (SELECT k.tick_ts, p.ts_unix FROM ticks k JOIN positions p
  ON (p.ingested_at IS NULL OR epoch_us(p.ingested_at) <= k.tick_ts * 1000000)
 AND NOT ((p.ingested_at IS NULL OR epoch_us(p.ingested_at) <= (k.tick_ts - 300) * 1000000) AND p.ts_unix < k.tick_ts - 86700)),
agg AS (SELECT tick_ts, count(*) AS total_records, max(ts_unix) AS newest,
  count(*) FILTER (WHERE ts_unix > tick_ts - 60) AS recent_records,
  count(*) FILTER (WHERE ts_unix < tick_ts - 86400) AS expired_rows FROM held GROUP BY tick_ts)
SELECT k.tick_ts, coalesce(a.total_records, 0) AS total_records,
  coalesce(k.tick_ts - a.newest, 999999) AS data_age, coalesce(k.tick_ts - a.newest, 999999) < 15 AS data_fresh,
  coalesce(a.recent_records, 0) AS recent_records, coalesce(a.recent_records, 0) > 0 AS producer_active,
  coalesce(a.expired_rows, 0) AS expired_rows,
  coalesce(a.recent_records, 0) > 0 AND coalesce(k.tick_ts - a.newest, 999999) < 15 AND coalesce(a.total_records, 0) > 0 AS all_healthy
FROM ticks k LEFT JOIN agg a ON k.tick_ts = a.tick_ts
