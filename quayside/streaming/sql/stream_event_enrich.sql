-- uses: user_profiles
SELECT event_id, event_time, event_type, user_id, link_id,
    user_profiles.user_id IS NOT NULL AS known_user,
    country, plan, partner, product_id, product_name
FROM chart_events
LEFT JOIN user_profiles USING (user_id)
LEFT JOIN affiliate_links USING (link_id)
