WITH latest_requests AS (
    SELECT * FROM outcomes WHERE outcome <> 'rejected'
    QUALIFY row_number() OVER (PARTITION BY topic, event_key ORDER BY received_at DESC, request_id DESC) = 1
),
elements AS (
    SELECT topic, event_key, 'retry' AS origin, first_pos, message_id, link, time_ms
    FROM sent
    WHERE acked_at IS NULL AND request_id IN (SELECT request_id FROM latest_requests WHERE outcome <> 'stored')
    UNION ALL BY NAME
    SELECT DISTINCT *, 'new' AS origin FROM buffered_clicks
)
SELECT
    topic, event_key,
    (row_number() OVER (
        sender ORDER BY first_pos NULLS LAST, time_ms NULLS FIRST, message_id, link NULLS FIRST
    ) - 1)::INTEGER AS pos,
    origin, message_id, link, time_ms
FROM elements
WINDOW sender AS (PARTITION BY topic, event_key)
QUALIFY count(first_pos) OVER sender > 0 OR count(*) OVER sender >= 5
