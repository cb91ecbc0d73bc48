SELECT
    file_path, topic, if(written_at < TIMESTAMPTZ '2025-03-12 00:00:00+00', 1, 2) AS run_no,
    count(*) AS sent_count
FROM stored_records
GROUP BY ALL
