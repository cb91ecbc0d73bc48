SELECT
    request_id, topic, event_key, outcome, outcome IN ('delivered', 'stored') AS success,
    CASE WHEN outcome <> 'rejected' THEN message_count END AS total_count, failed_count,
    if(outcome = 'stored', message_count, 0) AS stored_count, returned_ids AS failed_ids
FROM outcomes
