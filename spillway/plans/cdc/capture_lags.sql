-- All the values that `cdc_capture_lag_quantiles` summarizes.
SELECT
    make_timestamptz(epoch_us(source_time) // 3600000000 * 3600000000) AS hour_start,
    list(epoch_us(log_time) // 1000 - epoch_ms(source_time)) AS lags
FROM changes WHERE op <> 'r' AND source_time IS NOT NULL
GROUP BY ALL
