WITH effective AS (
    SELECT * FROM timeline
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY visit_id, visit_time ORDER BY lsn NULLS FIRST)
)
SELECT
    visit_id, visit_time, (count(state) OVER by_lsn)::INTEGER AS version_no,
    state.user_id, state.visited_page, state.device_type, state.device_os,
    lsn AS from_lsn, lead(lsn) OVER by_lsn AS to_lsn,
    committed_at AS valid_from, lead(committed_at) OVER by_lsn AS valid_to, to_lsn IS NULL AS is_current
FROM effective
WINDOW by_lsn AS (PARTITION BY visit_id, visit_time ORDER BY lsn NULLS FIRST)
QUALIFY state IS NOT NULL
