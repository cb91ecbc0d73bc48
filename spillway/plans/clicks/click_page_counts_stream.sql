SELECT
    topic, make_timestamptz(time_ms // 3600000 * 3600000000) AS hour_start,
    regexp_extract(link, '^[^?#]*') AS page, count(DISTINCT message_id) AS view_count
FROM logged_clicks WHERE message_id IS NOT NULL AND link IS NOT NULL AND time_ms IS NOT NULL
GROUP BY ALL
