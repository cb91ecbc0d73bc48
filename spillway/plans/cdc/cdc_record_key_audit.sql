WITH keyed AS (
    SELECT
        *, key ->> '$.visit_id' AS key_visit_id,
        CASE WHEN json_type(key, '$.visit_time') LIKE '%BIGINT' AND micros BETWEEN 0 AND 253402300799999999
            THEN make_timestamptz(micros) END AS key_visit_time
    FROM (
        SELECT
            *, TRY_CAST(try(decode(msg_key)) AS JSON) -> '$.payload' AS key,
            TRY_CAST(key ->> '$.visit_time' AS BIGINT) AS micros
        FROM change_records
    )
)
SELECT
    log_partition, log_offset, visit_id, visit_time, lsn,
    CASE
        WHEN msg_key IS NULL THEN 'no_key'
        WHEN key_visit_id IS NULL OR key_visit_time IS NULL THEN 'unreadable_key'
        WHEN key_visit_id <> visit_id OR key_visit_time <> visit_time THEN 'other_key'
    END AS problem,
    key_visit_id, key_visit_time
FROM keyed
WHERE problem IS NOT NULL
