SELECT
    log_partition, log_offset, log_time,
    CASE
        WHEN op = 'd' AND NOT lead(msg_value IS NULL, 1, false) OVER by_offset THEN 'missing_tombstone'
        WHEN msg_value IS NULL AND lag(op) OVER by_offset IS DISTINCT FROM 'd' THEN 'orphan_tombstone'
    END AS problem,
    lead(log_offset) OVER by_offset IS NULL AS is_last
FROM envelopes WHERE msg_key IS NOT NULL
WINDOW by_offset AS (PARTITION BY log_partition, msg_key ORDER BY log_offset)
QUALIFY problem IS NOT NULL
