SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day,
    count(*) AS n_rows,
    count(DISTINCT event_id) AS n_events,
    count(DISTINCT event_id) FILTER (event_time IS NULL) AS n_no_time,
    count(DISTINCT event_id) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS n_late,
    count(DISTINCT event_id) FILTER (event_time > received_at) AS n_future,
    count(DISTINCT event_id) FILTER (coalesce(event_type, '') NOT IN ('view', 'click'))
        AS n_other_type,
    count(DISTINCT event_id) FILTER (
        user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM site_users)
    ) AS n_unknown_user,
    count(DISTINCT event_id) FILTER (event_type = 'click' AND url IS NULL) AS n_bad_link
FROM chart_events
LEFT JOIN affiliate_links USING (link_id)
GROUP BY day
