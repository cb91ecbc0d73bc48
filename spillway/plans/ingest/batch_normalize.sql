SELECT request_id, pos, topic, event_key, form, payload, message_id, time_ms, link FROM messages
