SELECT
    topic, message_id, count(DISTINCT (msg_key, link, time_ms)) AS click_count, count(*) AS record_count,
    min(log_time) AS first_at, max(log_time) AS last_at
FROM logged_clicks WHERE message_id IS NOT NULL
GROUP BY topic, message_id
HAVING click_count > 1
