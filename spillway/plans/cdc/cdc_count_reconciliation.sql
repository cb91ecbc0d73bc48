SELECT
    device_type, device_os,
    count(*) FILTER (part = 'baseline') AS baseline_count,
    count(*) FILTER (part = 'insert') AS insert_count,
    baseline_count + count(*) FILTER (part = 'plus') - count(*) FILTER (part = 'minus') AS delta_count,
    count(*) FILTER (part = 'live') AS live_count,
    delta_count - live_count AS drift
FROM (
    SELECT 'baseline' AS part, device_type, device_os FROM visit_baseline
    UNION ALL
    SELECT 'insert', new_row.device_type, new_row.device_os FROM decoded WHERE op = 'c'
    UNION ALL
    SELECT 'plus', new_row.device_type, new_row.device_os FROM changes WHERE op IN ('c', 'u')
    UNION ALL
    SELECT 'minus', old_row.device_type, old_row.device_os FROM changes
    WHERE op IN ('u', 'd') AND old_row IS NOT NULL
    UNION ALL
    SELECT 'live', device_type, device_os FROM live_rows
)
GROUP BY device_type, device_os
HAVING baseline_count <> 0 OR insert_count <> 0 OR delta_count <> 0 OR live_count <> 0
