WITH clock AS (SELECT max(ts_unix) + 5 AS as_of FROM positions WHERE ts_unix > 0 AND ts_unix < 4102444800),
s AS (SELECT *, lead(snapshot_id) OVER (PARTITION BY store_name ORDER BY committed_at, snapshot_id) IS NOT NULL
    AND epoch_us(committed_at) < (SELECT as_of - 86400 FROM clock) * 1000000 AS listed FROM store_snapshots),
f AS (SELECT file_path, bool_and(listed) AS free, max(coalesce(file_bytes, 0)) AS bytes,
    arg_max(snapshot_id, (committed_at, snapshot_id)) AS snapshot_id
  FROM snapshot_files JOIN s USING (snapshot_id) GROUP BY file_path)
SELECT s.snapshot_id, store_name, committed_at, count(f.file_path) AS freed_files,
  CAST(coalesce(sum(f.bytes), 0) AS BIGINT) AS freed_bytes
FROM s LEFT JOIN f ON f.snapshot_id = s.snapshot_id AND f.free WHERE listed GROUP BY ALL
