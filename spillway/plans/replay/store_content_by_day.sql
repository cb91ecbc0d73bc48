-- The result of `fallback_store_compaction` as long as each topic and day fits one file.
SELECT
    l.topic, (l.written_at AT TIME ZONE 'UTC')::DATE AS store_date,
    count(DISTINCT file_path) AS source_files, count(*) FILTER (l.kind = 'broken') AS broken_lines,
    count(r.kind) AS record_count, count(DISTINCT msg_key) AS key_count,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
    min(time_ms) AS min_time_ms, max(time_ms) AS max_time_ms, least(record_count, 1) AS output_files
FROM store_lines l LEFT JOIN stored_records r USING (file_path, line_no)
GROUP BY l.topic, store_date
