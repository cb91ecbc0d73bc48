SELECT
    visit_id, visit_time, lsn, op,
    CASE
        WHEN op = 'c' AND prior IS NOT NULL THEN 'already_live'
        WHEN op <> 'c' AND prior IS NULL THEN 'unknown_row'
        WHEN op = 'u' AND old_row IS NULL THEN 'no_before'
        WHEN op IN ('u', 'd') AND old_row IS DISTINCT FROM prior THEN 'mismatch'
        WHEN op = 'r' AND new_row IS DISTINCT FROM prior THEN 'mismatch'
    END AS problem,
    previous_lsn
FROM (
    SELECT *, lag(state) OVER by_lsn AS prior, lag(lsn) OVER by_lsn AS previous_lsn
    FROM timeline
    WINDOW by_lsn AS (PARTITION BY visit_id, visit_time ORDER BY lsn NULLS FIRST)
)
WHERE problem IS NOT NULL
