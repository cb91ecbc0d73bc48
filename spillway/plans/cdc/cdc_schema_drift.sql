WITH members AS (
    SELECT
        log_time, member.key AS member_name,
        CASE
            WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
        END AS json_type
    FROM envelopes, json_each(envelope, '$.payload.after') AS member
    WHERE json_type(envelope, '$.payload.after') = 'OBJECT'
)
SELECT
    member_name, json_type, count(*) AS record_count, min(log_time) AS first_seen, max(log_time) AS last_seen,
    CASE
        WHEN member_name IN ('visit_id', 'visited_page', 'device_type', 'device_os')
            THEN if(json_type = 'string', 'declared', 'other_type')
        WHEN member_name IN ('user_id', 'visit_time') THEN if(json_type = 'number', 'declared', 'other_type')
        ELSE 'new_column'
    END AS status
FROM members
GROUP BY member_name, json_type
