SELECT
    run_no, device_type, device_os,
    (sum(inserts) OVER (PARTITION BY device_type, device_os ORDER BY run_no))::BIGINT AS count
FROM (
    SELECT
        CASE WHEN log_time < TIMESTAMPTZ '2025-03-16 00:00:00+00' THEN 1 ELSE 2 END AS run_no,
        new_row.device_type, new_row.device_os, count(*) AS inserts
    FROM decoded WHERE op = 'c'
    GROUP BY ALL
)
