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
o AS (SELECT *, count(*) FILTER (WHERE accepted) OVER (ORDER BY polled_at, poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS number FROM
  (SELECT * REPLACE (coalesce(accepted, false) AS accepted) FROM n))
SELECT arg_min(poll_id, (polled_at, poll_id)) FILTER (WHERE NOT accepted) AS first_poll_id,
  min(polled_at) FILTER (WHERE NOT accepted) AS started_at, max(polled_at) FILTER (WHERE NOT accepted) AS last_failed_at,
  max(polled_at) FILTER (WHERE accepted) AS recovered_at, count(*) FILTER (WHERE NOT accepted) AS failed_polls,
  count(*) FILTER (WHERE NOT accepted AND http_status <> 200) AS http_errors,
  count(DISTINCT object_id) FILTER (WHERE NOT accepted) AS objects
FROM o GROUP BY number HAVING count(*) FILTER (WHERE NOT accepted) > 0
