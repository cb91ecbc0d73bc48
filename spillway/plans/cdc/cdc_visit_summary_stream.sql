SELECT
    visit_id, count(*) AS page_views, count(DISTINCT visited_page) AS distinct_pages,
    min(visit_time) AS first_time, max(visit_time) AS last_time,
    first(visited_page ORDER BY visit_time) AS entry_page, last(visited_page ORDER BY visit_time) AS exit_page,
    last(user_id ORDER BY visit_time) AS user_id,
    last(device_type ORDER BY visit_time) AS device_type, last(device_os ORDER BY visit_time) AS device_os
FROM live_rows
GROUP BY visit_id
