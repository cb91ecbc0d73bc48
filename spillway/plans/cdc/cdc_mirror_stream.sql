SELECT
    unnest(coalesce(state, old_row)), op IS NOT DISTINCT FROM 'd' AS deleted, lsn AS last_lsn, op AS last_op
FROM latest
