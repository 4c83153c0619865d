SELECT log_offset, log_partition, log_ts, msg_key, msg_value, CAST(log_ts AS DATE) AS arrival_day FROM fix_messages
