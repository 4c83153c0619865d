WITH clock AS (SELECT max(ts_unix) + 5 AS as_of FROM positions WHERE ts_unix > 0 AND ts_unix < 4102444800)
SELECT id, max(ts_unix) AS latest_ts, any_value(clock.as_of) - max(ts_unix) AS age_seconds,
  any_value(clock.as_of) - max(ts_unix) < 15 AS data_fresh
FROM positions, clock GROUP BY id
