WITH clock AS (SELECT max(ts_unix) + 5 AS as_of FROM positions WHERE ts_unix > 0 AND ts_unix < 4102444800)
SELECT id, count(*) FILTER (WHERE ts_unix > clock.as_of - 60) AS recent_records,
  count(*) FILTER (WHERE ts_unix > clock.as_of - 60) > 0 AS producer_active
FROM positions, clock GROUP BY id
