SELECT state.*, lsn AS last_lsn
FROM timeline
WHERE committed_at IS NULL OR committed_at <= TIMESTAMPTZ '2025-03-14 15:00:00+00'
QUALIFY row_number() OVER (PARTITION BY timeline.visit_id, timeline.visit_time ORDER BY lsn DESC NULLS LAST) = 1
    AND state IS NOT NULL
