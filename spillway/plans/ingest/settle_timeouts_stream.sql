SELECT
    request_id, message_id, topic, event_key, received_at + INTERVAL 20 SECONDS AS deadline,
    if(error_text IS NULL, 'timeout', 'error') AS reason, error_text
FROM sent
LEFT JOIN (
    SELECT request_id, message_id, first(error_text ORDER BY reported_at, error_text) AS error_text
    FROM reports WHERE delay_us BETWEEN 0 AND 20000000
    GROUP BY ALL
) USING (request_id, message_id)
WHERE acked_at IS NULL
