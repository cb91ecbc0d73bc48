WITH survivors AS (
    SELECT log_partition, max(log_offset) AS log_offset
    FROM visit_change_log WHERE msg_key IS NOT NULL
    GROUP BY log_partition, msg_key
),
kept AS (
    SELECT visit_id, visit_time, lsn AS kept_lsn, CASE WHEN op <> 'd' THEN new_row END AS kept_state
    FROM change_records SEMI JOIN survivors USING (log_partition, log_offset)
    QUALIFY row_number() OVER (PARTITION BY visit_id, visit_time ORDER BY lsn DESC, log_partition, log_offset) = 1
)
SELECT
    visit_id, visit_time,
    CASE WHEN kept_state IS NULL THEN 'lost' WHEN state IS NULL THEN 'revived' ELSE 'stale' END AS problem,
    lsn AS last_lsn, kept_lsn
FROM latest LEFT JOIN kept USING (visit_id, visit_time)
WHERE lsn IS NOT NULL AND state IS DISTINCT FROM kept_state
