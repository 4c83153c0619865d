SELECT record_id, lpad(CAST(((ts_unix % 86400 + 86400) % 86400) // 3600 AS VARCHAR), 2, '0') || ':00' AS hour FROM positions
