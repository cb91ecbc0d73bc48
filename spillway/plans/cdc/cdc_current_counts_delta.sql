SELECT device_type, device_os, sum(delta)::BIGINT AS row_count
FROM (
    SELECT device_type, device_os, 1 AS delta FROM visit_baseline
    UNION ALL
    SELECT new_row.device_type, new_row.device_os, 1 FROM changes WHERE op IN ('c', 'u')
    UNION ALL
    SELECT old_row.device_type, old_row.device_os, -1 FROM changes WHERE op IN ('u', 'd') AND old_row IS NOT NULL
)
GROUP BY ALL
