-- uses: ads_fact_load
SELECT
    CASE
        WHEN ad_id IS NOT NULL THEN 'ad'
        WHEN ad_group_id IS NOT NULL THEN 'ad_group'
        WHEN campaign_id IS NOT NULL THEN 'campaign'
        WHEN portfolio_id IS NOT NULL THEN 'portfolio'
        WHEN sub_account_id IS NOT NULL THEN 'sub_account'
        WHEN account_id IS NOT NULL THEN 'account'
        ELSE 'total'
    END AS level,
    account_id, sub_account_id, portfolio_id, campaign_id, ad_group_id, ad_id,
    count(*) AS n_ads,
    sum(impressions)::BIGINT AS impressions,
    sum(clicks)::BIGINT AS clicks,
    sum(cost)::DECIMAL(20, 2) AS cost,
    sum(clicks) / nullif(sum(impressions), 0) AS click_rate
FROM ads_fact_load
GROUP BY ROLLUP (account_id, sub_account_id, portfolio_id, campaign_id, ad_group_id, ad_id)
HAVING count(*) > 0
