-- uses: unique_events
SELECT user_id,
    count(*) FILTER (event_type = 'view') AS n_views,
    count(*) FILTER (event_type = 'click') AS n_clicks,
    max(event_time) AS last_seen,
    CASE
        WHEN n_clicks >= 5 THEN 'frequent_clicker'
        WHEN n_clicks >= 1 THEN 'clicker'
        WHEN n_views >= 1 THEN 'viewer'
        ELSE 'inactive'
    END AS segment
FROM (SELECT user_id FROM chart_events UNION SELECT user_id FROM site_users)
LEFT JOIN (
    FROM unique_events WHERE event_time IS NOT NULL AND event_type IN ('view', 'click')
) USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
