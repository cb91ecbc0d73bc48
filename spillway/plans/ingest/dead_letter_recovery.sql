SELECT topic, message_id, request_id, event_key, link, time_ms
FROM messages
ANTI JOIN stored_messages USING (topic, message_id)
ANTI JOIN (FROM delivery_reports WHERE error_text IS NULL) USING (topic, message_id)
ANTI JOIN buffered_clicks USING (topic, message_id)
WHERE message_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY topic, message_id ORDER BY received_at DESC, request_id DESC, pos DESC
) = 1
