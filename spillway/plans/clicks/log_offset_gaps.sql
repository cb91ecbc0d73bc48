SELECT
    log_name, topic, log_partition,
    lag(log_offset) OVER by_offset + 1 AS first_missing, log_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count,
    lag(log_time) OVER by_offset AS time_before, log_time AS time_after
FROM (
    SELECT 'click_log' AS log_name, * FROM click_log
    UNION ALL BY NAME
    SELECT 'visit_change_log' AS log_name, '' AS topic, * FROM visit_change_log
)
WINDOW by_offset AS (PARTITION BY log_name, topic, log_partition ORDER BY log_offset)
QUALIFY missing_count > 0
