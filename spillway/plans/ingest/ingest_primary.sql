SELECT
    request_id, topic, event_key, outcome, outcome = 'delivered' AS success,
    CASE WHEN outcome <> 'rejected' THEN message_count END AS total_count, returned_ids AS failed_ids
FROM outcomes WHERE endpoint <> 'fallback'
