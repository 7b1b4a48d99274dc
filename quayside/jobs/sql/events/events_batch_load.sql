-- uses: unique_events, user_profiles, segment_users
SELECT event_id, (event_time AT TIME ZONE 'UTC')::DATE AS event_date, event_time, event_type,
    user_id, chart, link_id, country, plan, partner, product_name,
    if(user_id IS NULL, 'anonymous', segment) AS segment
FROM unique_events
LEFT JOIN user_profiles USING (user_id)
LEFT JOIN segment_users USING (user_id)
LEFT JOIN affiliate_links USING (link_id)
WHERE event_time IS NOT NULL AND event_type IS NOT NULL
