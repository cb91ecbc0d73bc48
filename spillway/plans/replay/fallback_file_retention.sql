SELECT
    file_path, l.topic, l.written_at,
    count(*) FILTER (l.kind = 'record') AS record_count, count(*) FILTER (l.kind = 'broken') AS broken_count,
    count(c.message_id) AS confirmed_count,
    count(*) FILTER (l.kind = 'record' AND r.message_id IS NULL) AS no_id_count,
    broken_count = 0 AND confirmed_count = record_count AS removable
FROM store_lines l
LEFT JOIN stored_records r USING (file_path, line_no)
LEFT JOIN first_clicks c ON c.topic = r.topic AND c.message_id = r.message_id
GROUP BY file_path, l.topic, l.written_at
