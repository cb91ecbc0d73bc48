SELECT
    endpoint, status, outcome, count(*) AS request_count,
    sum(if(outcome <> 'rejected', message_count, 0))::BIGINT AS submitted_messages,
    sum(failed_count)::BIGINT AS failed_id_count,
    sum(if(outcome = 'stored', message_count, 0))::BIGINT AS stored_messages
FROM outcomes
GROUP BY ALL
