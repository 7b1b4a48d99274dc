-- uses: unique_events, user_profiles
SELECT event_time::DATE AS day, country, plan,
    count(*) FILTER (event_type = 'view') AS n_views,
    count(*) FILTER (event_type = 'click') AS n_clicks,
    count(DISTINCT user_id) AS n_users
FROM unique_events
LEFT JOIN user_profiles USING (user_id)
WHERE event_type IN ('view', 'click') AND event_time IS NOT NULL
GROUP BY ALL
