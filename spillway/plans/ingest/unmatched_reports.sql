SELECT
    request_id, message_id, reported_at, topic, error_text, log_partition, log_offset,
    CASE
        WHEN received_at IS NULL THEN 'unknown_request'
        WHEN message_id IS NULL THEN 'no_id'
        WHEN NOT EXISTS (FROM sent s WHERE s.request_id = r.request_id AND s.message_id = r.message_id)
            THEN 'not_sent'
        WHEN error_text IS NULL AND delay_us NOT BETWEEN 0 AND 20000000 THEN 'untimely'
    END AS reason,
    delay_us
FROM reports r
WHERE reason IS NOT NULL
