WITH j AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND try(json_type(body)) = 'OBJECT' THEN body END AS o FROM api_payloads),
n0 AS (SELECT poll_id, object_id, polled_at, http_status,
  CASE WHEN json_type(o, '$.position.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.position.latitude') AS DOUBLE)
       WHEN json_type(o, '$.position.latitude') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(o, '$.position.latitude'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
       THEN CAST(regexp_replace(json_extract_string(o, '$.position.latitude'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(o, '$.position.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.position.longitude') AS DOUBLE)
       WHEN json_type(o, '$.position.longitude') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(o, '$.position.longitude'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
       THEN CAST(regexp_replace(json_extract_string(o, '$.position.longitude'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude,
  CASE WHEN json_type(o, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(o, '$.timestamp') AS BIGINT) END AS timestamp
  FROM j),
n AS (SELECT *, http_status = 200 AND latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp IS NOT NULL AS accepted FROM n0),
st AS (SELECT object_id, sum(c - 1) AS stale FROM (SELECT object_id, timestamp, count(*) AS c FROM n WHERE accepted GROUP BY 1, 2) GROUP BY 1)
SELECT n.object_id, count(*) AS polls, count(*) FILTER (WHERE http_status <> 200) AS http_errors,
  count(*) FILTER (WHERE http_status = 200 AND NOT accepted) AS unparseable,
  count(*) FILTER (WHERE accepted) AS accepted,
  CAST(coalesce(any_value(st.stale), 0) AS BIGINT) AS stale,
  max(polled_at) FILTER (WHERE accepted) AS last_ok_at
FROM n LEFT JOIN st ON n.object_id = st.object_id GROUP BY n.object_id
