WITH clicks AS (
    SELECT DISTINCT topic, event_key AS msg_key, message_id, time_ms
    FROM logged_clicks WHERE event_key IS NOT NULL AND message_id IS NOT NULL AND time_ms IS NOT NULL
),
pauses AS (
    SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY topic, msg_key ORDER BY time_ms) AS pause FROM clicks
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY topic, msg_key ORDER BY time_ms) AS session_no
    FROM pauses
)
SELECT
    topic, msg_key, make_timestamptz(min(time_ms) * 1000) AS started_at,
    make_timestamptz(max(time_ms) * 1000) AS ended_at, count(*) AS click_count
FROM numbered
GROUP BY topic, msg_key, session_no
