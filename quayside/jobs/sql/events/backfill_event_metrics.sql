-- uses: unique_events
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, chart,
    count(*) FILTER (event_type = 'view') AS n_views,
    count(*) FILTER (event_type = 'click') AS n_clicks,
    count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS n_late
FROM unique_events
WHERE event_type IN ('view', 'click') AND event_time IS NOT NULL
GROUP BY ALL
