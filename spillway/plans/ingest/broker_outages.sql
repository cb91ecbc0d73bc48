WITH probes AS (
    SELECT
        *, lead(received_at) OVER (ORDER BY received_at, request_id) AS next_at,
        row_number() OVER (ORDER BY received_at, request_id) AS place,
        place - row_number() OVER (PARTITION BY broker_reachable ORDER BY received_at, request_id) AS run
    FROM requests WHERE broker_reachable IS NOT NULL
)
SELECT
    first(request_id ORDER BY place) AS first_request_id, min(received_at) AS started_at,
    max(received_at) AS last_seen_at, last(next_at ORDER BY place) AS recovered_at,
    count(*) AS request_count, count(DISTINCT event_key) AS key_count,
    coalesce(sum(len(elements)), 0)::BIGINT AS message_count
FROM probes WHERE NOT broker_reachable
GROUP BY run
