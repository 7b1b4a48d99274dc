-- uses: unique_events
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, chart,
    count(*) FILTER (event_type = 'view') AS n_views,
    count(*) FILTER (event_type = 'click') AS n_clicks,
    count(DISTINCT user_id) FILTER (event_type = 'view') AS n_viewers,
    count(DISTINCT user_id) FILTER (event_type = 'click') AS n_clickers,
    n_clicks / nullif(n_views, 0) AS conversion_rate
FROM unique_events
WHERE event_type IN ('view', 'click') AND event_time IS NOT NULL
GROUP BY day, chart
