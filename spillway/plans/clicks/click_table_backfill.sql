SELECT
    topic, message_id, origin, event_key, link, time_ms, arrived_at,
    (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date
FROM (
    SELECT 1 AS source_no, 'log' AS origin, log_time AS arrived_at, * EXCLUDE (msg_key, msg_value)
    FROM logged_clicks
    UNION ALL BY NAME
    SELECT 2 AS source_no, 'store' AS origin, written_at AS arrived_at, msg_key AS event_key, *
    FROM stored_records
    UNION ALL BY NAME
    SELECT 3 AS source_no, 'request' AS origin, received_at AS arrived_at, *
    FROM messages WHERE request_id IN (SELECT request_id FROM statuses WHERE status <> 'rejected')
)
WHERE message_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY topic, message_id
    ORDER BY source_no, arrived_at, log_partition, log_offset, file_path, line_no, request_id, pos
) = 1
