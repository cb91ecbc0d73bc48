SELECT day AS as_of_date, state.device_type, state.device_os, count(*) AS row_count
FROM day_ends WHERE state IS NOT NULL
GROUP BY ALL
