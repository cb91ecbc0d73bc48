SELECT topic, event_key AS msg_key, payload AS msg_value, message_id, time_ms, link FROM stored_messages
