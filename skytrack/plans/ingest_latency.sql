WITH r AS (SELECT id, (epoch_us(ingested_at) - epoch_us(ts_utc)) / 1e6 AS latency_s
  FROM positions WHERE ts_utc IS NOT NULL AND ingested_at IS NOT NULL)
SELECT id, count(*) AS row_count, avg(latency_s) AS avg_latency_s, min(latency_s) AS min_latency_s,
  max(latency_s) AS max_latency_s, count(*) FILTER (WHERE latency_s >= 15) AS late_rows
FROM r GROUP BY id
