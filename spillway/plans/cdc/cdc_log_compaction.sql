SELECT *, count(*) OVER one_key - 1 AS superseded_count
FROM visit_change_log WHERE msg_key IS NOT NULL
WINDOW one_key AS (PARTITION BY log_partition, msg_key)
QUALIFY log_offset = max(log_offset) OVER one_key AND msg_value IS NOT NULL
