WITH bands AS (
    SELECT
        topic,
        CASE
            WHEN delay_us < 0 THEN 0
            WHEN delay_us < 60e6 THEN 1
            WHEN delay_us < 600e6 THEN 2
            WHEN delay_us < 3600e6 THEN 3
            WHEN delay_us < 86400e6 THEN 4
            WHEN delay_us < 7 * 86400e6 THEN 5
            ELSE 6
        END AS band,
        count(*) AS click_count
    FROM (SELECT topic, epoch_us(log_time) - time_ms * 1000 AS delay_us FROM first_clicks)
    WHERE delay_us IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(click_count) OVER (PARTITION BY topic ORDER BY band) / sum(click_count) OVER (PARTITION BY topic)
        AS cumulative_share
FROM bands
