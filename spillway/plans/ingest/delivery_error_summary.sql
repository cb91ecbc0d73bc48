SELECT *, report_count / sum(report_count) OVER (PARTITION BY report_date, topic) AS share
FROM (
    SELECT
        (reported_at AT TIME ZONE 'UTC')::DATE AS report_date, topic, error_text,
        count(*) AS report_count, count(DISTINCT request_id) AS request_count,
        min(reported_at) AS first_at, max(reported_at) AS last_at
    FROM (SELECT DISTINCT * FROM delivery_reports)
    GROUP BY ALL
)
