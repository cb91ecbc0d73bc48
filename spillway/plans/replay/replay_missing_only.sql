SELECT topic, message_id, file_path, line_no, msg_key, msg_value, time_ms
FROM stored_records ANTI JOIN logged_clicks USING (topic, message_id)
WHERE message_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, message_id ORDER BY written_at, file_path, line_no) = 1
