SELECT
    topic, message_id, count(DISTINCT (log_partition, log_offset)) AS copies,
    count(DISTINCT request_id) AS request_count, min(reported_at) AS first_at, max(reported_at) AS last_at,
    CASE
        WHEN request_count = 1 THEN 'same_batch'
        WHEN max(delay_us) > 20000000 THEN 'late_ack'
        ELSE 'resent'
    END AS cause
FROM reports
WHERE error_text IS NULL AND message_id IS NOT NULL AND log_partition IS NOT NULL AND log_offset IS NOT NULL
GROUP BY topic, message_id
HAVING copies > 1
