WITH RECURSIVE links AS (
    SELECT DISTINCT a.request_id AS one, b.request_id AS other
    FROM messages a JOIN messages b USING (topic, message_id)
),
-- Everything that can be reached from a request without a smaller neighbour, as each group's least one is.
reached AS (
    SELECT request_id AS start, request_id FROM requests
    WHERE elements IS NOT NULL AND request_id NOT IN (SELECT one FROM links WHERE other < one)
    UNION
    SELECT start, other FROM reached JOIN links ON one = request_id
)
SELECT
    request_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    row_number() OVER (PARTITION BY group_id ORDER BY received_at, request_id) AS attempt_no
FROM (SELECT request_id, min(start) AS group_id FROM reached GROUP BY ALL) JOIN requests USING (request_id)
