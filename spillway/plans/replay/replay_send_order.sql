SELECT
    file_path, line_no, topic, round_no, msg_key, time_ms,
    rank() OVER (PARTITION BY round_no, topic, msg_key ORDER BY time_ms NULLS FIRST) AS send_rank
FROM stored_records
