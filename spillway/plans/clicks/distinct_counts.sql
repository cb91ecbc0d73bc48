-- The true numbers behind `click_distinct_estimates`.
WITH dated AS (
    SELECT topic, (log_time AT TIME ZONE 'UTC')::DATE AS log_date, message_id, msg_key FROM logged_clicks
),
days AS (
    SELECT
        topic, log_date, count(*) AS record_count,
        count(DISTINCT message_id) AS distinct_ids, count(DISTINCT msg_key) AS distinct_keys
    FROM dated
    GROUP BY ALL
)
SELECT
    *,
    (
        SELECT count(DISTINCT msg_key) FROM dated
        WHERE topic = days.topic AND log_date BETWEEN days.log_date - 6 AND days.log_date
    ) AS distinct_keys_7d
FROM days
