WITH m AS (SELECT log_offset, log_partition, log_ts, msg_value, try(decode(msg_value)) AS v FROM fix_messages),
j AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND try(json_type(v)) = 'OBJECT' THEN v END AS o FROM m),
d AS (SELECT log_offset, log_partition, log_ts, msg_value,
  CASE WHEN json_type(o, '$.name') = 'VARCHAR' THEN json_extract_string(o, '$.name') END AS name,
  CASE WHEN json_type(o, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(o, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(o, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.latitude') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(o, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.longitude') AS DOUBLE) END AS longitude,
  CASE WHEN json_type(o, '$.altitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.altitude') AS DOUBLE) END AS altitude,
  CASE WHEN json_type(o, '$.velocity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.velocity') AS DOUBLE) END AS velocity,
  CASE WHEN json_type(o, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(o, '$.timestamp') AS BIGINT) END AS timestamp,
  CASE WHEN json_type(o, '$.visibility') = 'VARCHAR' THEN json_extract_string(o, '$.visibility') END AS visibility,
  o IS NULL AS malformed
FROM j), c AS (SELECT log_offset, log_partition, log_ts, msg_value, malformed,
  CAST(id AS VARCHAR) || '_' || CAST(timestamp AS VARCHAR) AS record_id, id, timestamp AS ts_unix,
  to_timestamp(timestamp) AS ts_utc, latitude, longitude, altitude AS altitude_km, velocity AS velocity_kmh, visibility
FROM d),
r AS (SELECT *, CASE WHEN malformed THEN 'malformed' WHEN ts_unix IS NULL THEN 'null_ts_unix' WHEN record_id IS NULL THEN 'null_key'
  WHEN length(record_id) > 50 THEN 'key_too_long' WHEN length(visibility) > 50 THEN 'visibility_too_long' END AS reason FROM c),
acc AS (SELECT record_id, row_number() OVER (PARTITION BY record_id ORDER BY log_ts, log_offset) AS k FROM r WHERE reason IS NULL),
stored AS (SELECT DISTINCT record_id FROM positions)
SELECT (SELECT count(*) FROM r) AS total_messages,
  (SELECT count(*) FROM r WHERE reason = 'malformed') AS malformed,
  (SELECT count(*) FROM r WHERE reason = 'null_ts_unix') AS null_ts_unix,
  (SELECT count(*) FROM r WHERE reason = 'null_key') AS null_key,
  (SELECT count(*) FROM r WHERE reason IN ('visibility_too_long', 'key_too_long')) AS visibility_too_long,
  (SELECT count(*) FROM acc WHERE k > 1) AS repeated,
  (SELECT count(*) FROM acc WHERE k = 1 AND record_id IN (SELECT record_id FROM stored)) AS already_stored,
  (SELECT count(*) FROM acc WHERE k = 1 AND record_id NOT IN (SELECT record_id FROM stored)) AS appended
