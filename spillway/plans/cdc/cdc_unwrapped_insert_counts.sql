SELECT
    content ->> '$.after.device_type' AS device_type, content ->> '$.after.device_os' AS device_os,
    count(*) FILTER (wrapped) AS wrapped_count, count(*) FILTER (NOT wrapped) AS unwrapped_count,
    count(*) AS total_count
FROM (
    SELECT
        json_type(envelope, '$.payload') IS NOT DISTINCT FROM 'OBJECT' AS wrapped,
        CASE WHEN wrapped THEN envelope -> '$.payload' ELSE envelope END AS content
    FROM envelopes
)
WHERE (content ->> '$.op') = 'c'
GROUP BY ALL
