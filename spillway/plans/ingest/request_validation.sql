SELECT
    request_id, -1 AS pos, topic, event_key,
    CASE WHEN body IS NULL THEN 'no_body' WHEN json_valid(body) THEN 'not_array' ELSE 'invalid_json' END AS reason,
    true AS fatal
FROM requests WHERE elements IS NULL
UNION ALL
SELECT
    request_id, pos, m.topic, m.event_key,
    CASE
        WHEN json_type(click) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN message_id IS NULL THEN 'no_id'
        WHEN time_ms IS NULL THEN 'bad_time'
        WHEN link IS NULL THEN 'no_link'
    END AS reason,
    reason IN ('not_object', 'no_id') AND status <> 'bypassed'
FROM messages m JOIN statuses USING (request_id)
WHERE reason IS NOT NULL
