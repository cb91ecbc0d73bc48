SELECT
    request_id, pos, s.topic, s.event_key AS msg_key, s.received_at,
    row_number() OVER (PARTITION BY s.topic, s.event_key ORDER BY s.received_at, request_id, pos) AS key_seq,
    message_id, payload AS msg_value
FROM messages JOIN statuses s USING (request_id)
WHERE status = 'attempted'
