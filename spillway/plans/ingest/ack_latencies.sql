-- All the values that `ack_latency_quantiles` summarizes.
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS request_date, request_topic AS topic, list(delay_us) AS delays
FROM reports WHERE error_text IS NULL AND received_at IS NOT NULL
GROUP BY ALL
