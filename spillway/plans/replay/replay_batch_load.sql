SELECT
    round_no, count(*) AS record_count, coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
    count(DISTINCT (topic, msg_key)) AS key_count, max(key_records) AS largest_key_records
FROM (SELECT *, count(*) OVER (PARTITION BY round_no, topic, msg_key) AS key_records FROM stored_records)
GROUP BY round_no
