SELECT
    topic, msg_key, count(*) AS record_count, count(DISTINCT round_no) AS round_count,
    count(*) FILTER (behind > 0) AS inverted_count, greatest(max(behind), 0) AS max_behind_ms
FROM (
    SELECT *, max(time_ms) OVER earlier - time_ms AS behind
    FROM stored_records WHERE msg_key IS NOT NULL AND time_ms IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY topic, msg_key ORDER BY round_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
GROUP BY ALL
