-- uses: unique_events
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, chart,
    count(*) FILTER (event_type = 'view') AS n_views,
    count(*) FILTER (event_type = 'click') AS n_clicks
FROM unique_events
WHERE event_type IN ('view', 'click') AND received_at <= event_time + INTERVAL 1 HOUR
GROUP BY ALL
