SELECT
    log_partition, log_offset, visit_id, visit_time, lsn, op, max(lsn) OVER earlier AS highest_earlier_lsn,
    if(list_contains(list(lsn) OVER earlier, lsn), 'redelivered', 'overtaken') AS problem
FROM change_records
WINDOW earlier AS (
    PARTITION BY visit_id, visit_time ORDER BY log_partition, log_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY lsn <= highest_earlier_lsn
