SELECT
    visit_id, visit_time, lsn, op, tx_id, committed_at, captured_at, log_partition, log_offset,
    old_row.user_id AS old_user_id, old_row.visited_page AS old_visited_page,
    old_row.device_type AS old_device_type, old_row.device_os AS old_device_os,
    new_row.user_id AS new_user_id, new_row.visited_page AS new_visited_page,
    new_row.device_type AS new_device_type, new_row.device_os AS new_device_os
FROM changes
