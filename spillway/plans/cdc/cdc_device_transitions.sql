SELECT
    old_row.device_type AS old_device_type, old_row.device_os AS old_device_os,
    new_row.device_type AS new_device_type, new_row.device_os AS new_device_os,
    count(*) AS update_count, count(DISTINCT visit_id) AS visit_count
FROM changes
WHERE op = 'u' AND old_row IS NOT NULL
    AND (old_device_type IS DISTINCT FROM new_device_type OR old_device_os IS DISTINCT FROM new_device_os)
GROUP BY ALL
