SELECT log_offset, log_partition, log_ts, msg_key, msg_value FROM fix_messages
