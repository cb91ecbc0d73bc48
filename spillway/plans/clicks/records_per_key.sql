-- The true numbers behind `hot_keys`, for every key.
SELECT *, count(*) AS records, sum(count(*)) OVER (PARTITION BY origin, topic)::BIGINT AS total
FROM (
    SELECT 'log' AS origin, topic, msg_key FROM click_log
    UNION ALL
    SELECT 'store', topic, encode(msg_key) FROM stored_records
)
WHERE msg_key IS NOT NULL
GROUP BY origin, topic, msg_key
