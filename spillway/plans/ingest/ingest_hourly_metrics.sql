SELECT
    time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, topic, endpoint,
    count(*) FILTER (outcome = 'rejected') AS rejected_requests,
    count(*) FILTER (outcome = 'delivered') AS delivered_requests,
    count(*) FILTER (outcome = 'stored') AS stored_requests,
    count(*) FILTER (outcome = 'returned') AS returned_requests,
    sum(if(outcome <> 'rejected', message_count, 0))::BIGINT AS submitted_messages,
    sum(failed_count)::BIGINT AS failed_id_count,
    sum(if(outcome = 'stored', message_count, 0))::BIGINT AS stored_messages
FROM outcomes
GROUP BY ALL
