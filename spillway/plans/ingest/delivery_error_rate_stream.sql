SELECT
    topic, window_start, window_start + INTERVAL 15 MINUTES AS window_end,
    count(*) AS report_count, count(error_text) AS error_count, error_count / report_count AS error_rate
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, reported_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM (SELECT DISTINCT * FROM delivery_reports)
)
GROUP BY topic, window_start
