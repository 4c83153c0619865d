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
FROM j)
SELECT log_offset, name, id, latitude, longitude, altitude, velocity, timestamp, visibility, malformed FROM d
