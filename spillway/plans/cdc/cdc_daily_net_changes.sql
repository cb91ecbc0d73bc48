WITH states AS (
    SELECT *, lag(state) OVER (PARTITION BY visit_id, visit_time ORDER BY day NULLS FIRST) AS previous
    FROM (
        SELECT * FROM day_ends
        UNION ALL
        SELECT NULL, visit_id, visit_time, state FROM timeline WHERE op IS NULL
    )
)
SELECT
    day AS change_date, visit_id, visit_time,
    CASE WHEN previous IS NULL THEN 'insert' WHEN state IS NULL THEN 'delete' ELSE 'update' END AS action,
    shown.user_id, shown.visited_page, shown.device_type, shown.device_os
FROM (SELECT *, coalesce(state, previous) AS shown FROM states)
WHERE day IS NOT NULL AND state IS DISTINCT FROM previous
