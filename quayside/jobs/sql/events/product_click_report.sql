-- uses: unique_events
WITH charts AS (
    SELECT chart,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'click') AS clicks
    FROM unique_events
    GROUP BY chart
)
SELECT e.chart, product_id,
    count(*) AS n_clicks,
    count(DISTINCT user_id) AS n_users,
    n_clicks / clicks AS click_share,
    n_clicks / nullif(views, 0) AS clicks_per_view
FROM unique_events e
LEFT JOIN affiliate_links USING (link_id)
JOIN charts ON charts.chart IS NOT DISTINCT FROM e.chart
WHERE event_type = 'click'
GROUP BY e.chart, product_id, views, clicks
