WITH runs(run_no, seen_before) AS (
    VALUES (1, TIMESTAMPTZ '2025-03-12 00:00:00+00'), (2, TIMESTAMPTZ 'infinity'), (3, TIMESTAMPTZ 'infinity')
),
inserts AS (
    SELECT run_no, new_row.device_type, new_row.device_os, count(*) AS n
    FROM runs JOIN decoded ON log_time < seen_before WHERE op = 'c' GROUP BY ALL
),
clicks AS (
    SELECT DISTINCT run_no, topic, event_key, message_id, time_ms
    FROM runs JOIN logged_clicks ON log_time < seen_before
    WHERE event_key IS NOT NULL AND message_id IS NOT NULL AND time_ms IS NOT NULL
),
pauses AS (
    SELECT run_no, time_ms - lag(time_ms) OVER (PARTITION BY run_no, topic, event_key ORDER BY time_ms) AS pause
    FROM clicks
)
SELECT
    'insert_counts' AS consumer, run_no,
    (SELECT count(*) FROM visit_change_log WHERE log_time < seen_before AND run_no < 3) AS records_read,
    (SELECT count(*) FROM inserts WHERE inserts.run_no = runs.run_no) AS row_count,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM inserts WHERE inserts.run_no = runs.run_no) AS total_count
FROM runs
UNION ALL
SELECT
    'sessions', run_no,
    (SELECT count(*) FROM click_log WHERE log_time < seen_before AND run_no < 3),
    (SELECT count(*) FROM pauses WHERE pauses.run_no = runs.run_no AND coalesce(pause > 1800000, true)),
    (SELECT count(*) FROM pauses WHERE pauses.run_no = runs.run_no)
FROM runs
