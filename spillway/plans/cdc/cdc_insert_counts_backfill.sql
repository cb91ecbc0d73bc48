SELECT *, (sum(new_count) OVER (PARTITION BY device_type, device_os ORDER BY log_date))::BIGINT AS count
FROM (
    SELECT
        (log_time AT TIME ZONE 'UTC')::DATE AS log_date, new_row.device_type, new_row.device_os,
        count(*) AS new_count
    FROM decoded WHERE op = 'c'
    GROUP BY ALL
)
