-- uses: ads_fact_load
SELECT ad_id, ad_name,
    (SELECT unit_name FROM ad_units WHERE unit_id = ad.ad_group_id) AS ad_group_name,
    (SELECT unit_name FROM ad_units WHERE unit_id = ad.campaign_id) AS campaign_name,
    (SELECT unit_name FROM ad_units WHERE unit_id = ad.portfolio_id) AS portfolio_name,
    (SELECT unit_name FROM ad_units WHERE unit_id = ad.sub_account_id) AS sub_account_name,
    (SELECT unit_name FROM ad_units WHERE unit_id = ad.account_id) AS account_name,
    impressions, clicks, cost
FROM ads_fact_load ad
