SELECT
    device_type, device_os, count(*) AS row_count,
    count(DISTINCT visit_id) AS visit_count, count(DISTINCT user_id) AS user_count
FROM live_rows
GROUP BY ALL
