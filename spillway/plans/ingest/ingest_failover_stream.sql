SELECT
    request_id, pos, if(status = 'bypassed', 'store', 'log') AS destination, m.topic, m.event_key,
    message_id, time_ms
FROM messages m JOIN statuses USING (request_id)
WHERE status <> 'rejected'
