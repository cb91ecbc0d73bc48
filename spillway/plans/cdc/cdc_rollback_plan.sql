WITH writes AS (
    SELECT * FROM changes WHERE op <> 'r'
),
spans AS (
    SELECT visit_id, visit_time, min(lsn) AS first_lsn, max(lsn) AS last_lsn
    FROM writes WHERE (committed_at AT TIME ZONE 'UTC')::DATE = DATE '2025-03-19'
    GROUP BY ALL
),
actions AS (
    SELECT
        s.*,
        CASE
            WHEN f.op <> 'c' AND l.op = 'd' THEN 'insert'
            WHEN f.op = 'c' AND l.op <> 'd' THEN 'delete'
            WHEN f.op <> 'c' AND f.old_row IS DISTINCT FROM l.new_row THEN 'update'
        END AS action,
        CASE WHEN action <> 'delete' THEN f.old_row END AS original
    FROM spans s
    JOIN writes f ON f.visit_id = s.visit_id AND f.visit_time = s.visit_time AND f.lsn = s.first_lsn
    JOIN writes l ON l.visit_id = s.visit_id AND l.visit_time = s.visit_time AND l.lsn = s.last_lsn
)
SELECT
    visit_id, visit_time, action,
    original.user_id, original.visited_page, original.device_type, original.device_os,
    action = 'delete' OR original IS NOT NULL AS restorable,
    EXISTS (
        FROM writes w WHERE w.visit_id = a.visit_id AND w.visit_time = a.visit_time AND w.lsn > a.last_lsn
    ) AS conflict
FROM actions a
WHERE action IS NOT NULL
