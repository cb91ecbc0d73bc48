-- The counts that `insert_volume_forecast` learns from and predicts.
SELECT
    new_row.device_type, make_timestamptz(epoch_us(committed_at) // 3600000000 * 3600000000) AS hour_start,
    count(*) AS inserts
FROM changes WHERE op = 'c'
GROUP BY ALL
