SELECT
    topic, log_partition, event_key AS msg_key, count(*) AS record_count,
    count(*) FILTER (behind > 0) AS out_of_order_count, max(behind) AS max_behind_ms
FROM (
    SELECT
        *, max(time_ms) OVER (PARTITION BY topic, log_partition, event_key ORDER BY log_offset) - time_ms AS behind
    FROM logged_clicks WHERE event_key IS NOT NULL AND time_ms IS NOT NULL
)
GROUP BY topic, log_partition, event_key
