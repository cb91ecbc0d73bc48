SELECT request_id, message_id, copies, first_pos, link, time_ms, acked_at IS NOT NULL AS delivered, acked_at
FROM sent
