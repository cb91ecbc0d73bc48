SELECT
    policy, topic, count(*) FILTER (stores) AS stored_requests, count(*) FILTER (NOT stores) AS returned_requests,
    sum(if(stores, failed_count, 0))::BIGINT AS stored_ids, sum(if(stores, 0, failed_count))::BIGINT AS returned_ids
FROM outcomes, LATERAL (
    VALUES
        ('never', false),
        ('all_messages', failed_count = message_count),
        ('all_ids', failed_count = id_count),
        ('any_id', true)
) AS policies (policy, stores)
WHERE failed_count > 0
GROUP BY ALL
