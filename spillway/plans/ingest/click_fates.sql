SELECT
    o.topic, message_id, count(DISTINCT request_id) AS request_count,
    min(o.received_at) AS first_received_at, max(o.received_at) AS last_received_at,
    CASE
        WHEN count(acked_at) > 0 THEN 'delivered'
        WHEN bool_or(outcome = 'stored') THEN 'stored'
        WHEN bool_or(status = 'attempted') THEN 'returned'
        ELSE 'rejected'
    END AS fate,
    min(o.received_at) FILTER (acked_at IS NOT NULL OR outcome = 'stored') AS safe_at
FROM messages JOIN outcomes o USING (request_id) LEFT JOIN sent USING (request_id, message_id)
WHERE message_id IS NOT NULL
GROUP BY o.topic, message_id
