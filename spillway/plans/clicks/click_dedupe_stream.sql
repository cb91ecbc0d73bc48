SELECT topic, message_id, log_partition, log_offset, log_time, event_key AS msg_key, link, time_ms
FROM first_clicks
