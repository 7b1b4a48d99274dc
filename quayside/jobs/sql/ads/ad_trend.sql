-- uses: ads_fact_load
WITH months AS (
    SELECT month,
        CASE WHEN device IS NOT NULL THEN 'device' WHEN geo IS NOT NULL THEN 'geo' ELSE 'all' END
            AS slice,
        coalesce(device, geo, 'all') AS slice_value,
        count(*) AS n_ads,
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(cost)::DECIMAL(20, 2) AS cost
    FROM ads_fact_load
    WHERE month IS NOT NULL
    GROUP BY GROUPING SETS ((month), (month, device), (month, geo))
)
SELECT m.*, (m.cost - earlier.cost)::DECIMAL(21, 2) AS cost_change
FROM months m
LEFT JOIN months earlier
    ON earlier.slice = m.slice
    AND earlier.slice_value = m.slice_value
    AND earlier.month = m.month - INTERVAL 1 MONTH
