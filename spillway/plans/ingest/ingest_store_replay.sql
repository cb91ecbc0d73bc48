SELECT
    topic, event_key, message_id,
    count(*) FILTER (direct) AS direct_count, count(*) FILTER (NOT direct) AS replayed_count
FROM (
    SELECT topic, event_key, message_id, true AS direct FROM sent WHERE acked_at IS NOT NULL
    UNION ALL
    SELECT topic, event_key, message_id, false FROM stored_messages
)
GROUP BY ALL
