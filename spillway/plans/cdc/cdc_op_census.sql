SELECT
    (log_time AT TIME ZONE 'UTC')::DATE AS log_date,
    CASE
        WHEN msg_value IS NULL THEN 'tombstone'
        WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(envelope, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_envelope'
        WHEN op IN ('c', 'u', 'd', 'r') THEN op
        ELSE 'other_op'
    END AS kind,
    count(*) AS record_count, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM envelopes
GROUP BY ALL
