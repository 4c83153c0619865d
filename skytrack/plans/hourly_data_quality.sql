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
a AS (SELECT *, CASE WHEN malformed THEN 'malformed' WHEN ts_unix IS NULL THEN 'null_ts_unix' WHEN record_id IS NULL THEN 'null_key'
  WHEN length(record_id) > 50 THEN 'key_too_long' WHEN length(visibility) > 50 THEN 'visibility_too_long' END IS NULL AS accepted FROM c),
n AS (SELECT *, accepted AND row_number() OVER (PARTITION BY accepted, record_id ORDER BY log_ts, log_offset) > 1 AS again FROM a)
SELECT date_trunc('hour', log_ts) AS hour_start, count(*) AS messages, count(*) FILTER (NOT accepted) AS rejected,
  count(*) FILTER (again) AS repeated, count(*) FILTER (accepted AND epoch_ms(log_ts) >= ts_unix * 1000 + 15000) AS late,
  count(*) FILTER (accepted AND (latitude IS NULL OR longitude IS NULL)) AS no_position,
  count(*) FILTER (accepted AND (latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180) AND latitude IS NOT NULL AND longitude IS NOT NULL) AS bad_position,
  count(*) FILTER (accepted AND (altitude_km IS NULL OR velocity_kmh IS NULL)) AS no_measurement,
  count(*) FILTER (accepted AND (visibility IS NULL OR visibility NOT IN ('daylight', 'eclipsed'))) AS odd_visibility
FROM n GROUP BY 1
