SELECT visit_id, visit_time, lsn, column_name, committed_at, old_value, new_value
FROM changes, LATERAL (
    VALUES
        ('user_id', old_row.user_id::VARCHAR, new_row.user_id::VARCHAR),
        ('visited_page', old_row.visited_page, new_row.visited_page),
        ('device_type', old_row.device_type, new_row.device_type),
        ('device_os', old_row.device_os, new_row.device_os)
) AS compared (column_name, old_value, new_value)
WHERE op = 'u' AND old_row IS NOT NULL AND old_value IS DISTINCT FROM new_value
