-- uses: unique_events
SELECT c.event_id AS click_id, c.user_id, c.chart, c.link_id, v.event_id AS view_id,
    (epoch_us(c.event_time) - epoch_us(v.event_time)) // 1000 AS delay_ms
FROM (FROM unique_events WHERE event_type = 'click') c
LEFT JOIN (FROM unique_events WHERE event_type = 'view') v
    ON v.user_id = c.user_id
    AND v.chart = c.chart
    AND v.event_time BETWEEN c.event_time - INTERVAL 30 MINUTE AND c.event_time
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY v.event_time DESC, v.event_id DESC) = 1
