WITH clock AS (SELECT max(ts_unix) + 5 AS as_of FROM positions WHERE ts_unix > 0 AND ts_unix < 4102444800)
SELECT count(*) FILTER (WHERE ts_unix < clock.as_of - 86400) AS expired_rows FROM positions, clock
