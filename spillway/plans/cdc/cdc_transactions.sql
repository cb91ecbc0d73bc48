SELECT
    tx_id, count(*) FILTER (op = 'c') AS insert_count, count(*) FILTER (op = 'u') AS update_count,
    count(*) FILTER (op = 'd') AS delete_count,
    count(DISTINCT visit_id) AS visit_count, count(DISTINCT log_partition) AS partition_count,
    min(lsn) AS first_lsn, max(lsn) AS last_lsn, max(committed_at) AS committed_at, max(log_time) AS arrived_at
FROM changes WHERE op <> 'r' AND tx_id IS NOT NULL
GROUP BY tx_id
