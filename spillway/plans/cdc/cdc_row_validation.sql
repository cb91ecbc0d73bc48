SELECT
    log_partition, log_offset, column_name,
    CASE
        WHEN value IS NULL THEN 'missing'
        WHEN length(value) > max_length THEN 'too_long'
        WHEN column_name = 'device_type' AND value NOT IN ('tablet', 'smartphone', 'pc') THEN 'not_allowed'
    END AS rule,
    value AS bad_value
FROM decoded, LATERAL (
    VALUES
        ('visit_id', new_row.visit_id, 40),
        ('user_id', new_row.user_id::VARCHAR, NULL),
        ('visited_page', new_row.visited_page, 20),
        ('visit_time', new_row.visit_time::VARCHAR, NULL),
        ('device_type', new_row.device_type, NULL),
        ('device_os', new_row.device_os, 100)
) AS checked (column_name, value, max_length)
WHERE op IN ('c', 'u', 'r') AND rule IS NOT NULL
