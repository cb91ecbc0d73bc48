SELECT request_id, message_id, first_pos, topic, event_key, payload
FROM sent
WHERE acked_at IS NULL AND request_id IN (SELECT request_id FROM outcomes WHERE outcome = 'returned')
