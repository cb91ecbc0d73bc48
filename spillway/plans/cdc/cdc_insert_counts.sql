SELECT new_row.device_type, new_row.device_os, count(*) AS count
FROM decoded WHERE op = 'c'
GROUP BY ALL
