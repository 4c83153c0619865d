WITH clock AS (SELECT max(ts_unix) + 5 AS as_of FROM positions WHERE ts_unix > 0 AND ts_unix < 4102444800)
SELECT true AS table_exists, count(*) AS total_records, max(ts_unix) AS latest_ts,
  coalesce(any_value(clock.as_of) - max(ts_unix), 999999) AS data_age FROM positions, clock
