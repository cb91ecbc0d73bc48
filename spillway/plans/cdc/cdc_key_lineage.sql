WITH RECURSIVE moves AS (
    SELECT
        lsn, d.visit_id AS old_visit_id, d.visit_time AS old_visit_time,
        c.visit_id AS new_visit_id, c.visit_time AS new_visit_time,
        (
            SELECT last(CASE e.op WHEN 'c' THEN e.lsn END ORDER BY e.lsn) FROM changes e
            WHERE e.visit_id = d.visit_id AND e.visit_time = d.visit_time AND e.op IN ('c', 'd') AND e.lsn < d.lsn
        ) AS created_by
    FROM changes d JOIN changes c USING (lsn)
    WHERE d.op = 'd' AND c.op = 'c' AND lsn IN (SELECT lsn FROM changes GROUP BY lsn HAVING count(*) = 2)
),
chains AS (
    SELECT *, old_visit_id AS origin_visit_id, old_visit_time AS origin_visit_time, 1 AS hop_no
    FROM moves WHERE created_by IS NULL OR created_by NOT IN (SELECT lsn FROM moves)
    UNION ALL
    SELECT moves.*, origin_visit_id, origin_visit_time, hop_no + 1
    FROM chains JOIN moves ON moves.created_by = chains.lsn
)
SELECT * EXCLUDE (created_by) FROM chains
