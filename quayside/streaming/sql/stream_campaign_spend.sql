-- uses: ads_fact_load
SELECT campaign_id,
    count(*) AS n_ads,
    sum(impressions)::BIGINT AS impressions,
    sum(clicks)::BIGINT AS clicks,
    sum(cost)::DECIMAL(20, 2) AS cost
FROM ads_fact_load
GROUP BY campaign_id
