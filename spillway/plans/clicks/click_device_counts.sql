SELECT topic, visit_id IS NOT NULL AS matched, device_type, device_os, count(*) AS click_count
FROM (
    SELECT * FROM first_clicks
    LEFT JOIN live_rows ON event_key = 'member-' || user_id AND epoch_us(visit_time) <= time_ms * 1000
    QUALIFY row_number() OVER (PARTITION BY topic, message_id ORDER BY visit_time DESC, visit_id DESC) = 1
)
GROUP BY ALL
