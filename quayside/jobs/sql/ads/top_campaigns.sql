-- uses: ads_fact_load
WITH campaigns AS (
    SELECT account_id, campaign_id, sum(cost)::DECIMAL(20, 2) AS cost, sum(clicks)::BIGINT AS clicks
    FROM ads_fact_load
    GROUP BY account_id, campaign_id
)
SELECT c.account_id,
    row_number() OVER (PARTITION BY c.account_id ORDER BY cost DESC, c.campaign_id)::INT AS place,
    c.campaign_id,
    unit_name AS campaign_name,
    cost,
    clicks,
    cost::DOUBLE / nullif(sum(cost) OVER (PARTITION BY c.account_id), 0)::DOUBLE AS cost_share,
    cost::DOUBLE / nullif(clicks, 0) AS cost_per_click
FROM campaigns c
JOIN ad_units ON unit_id = c.campaign_id
QUALIFY place <= 3
