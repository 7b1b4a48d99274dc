-- Every valid version of every ad, with its month.
SELECT DISTINCT *, date_trunc('month', coalesce(click_date, view_date))::DATE AS month
FROM ad_feed
WHERE bid >= 0 AND impressions >= 0 AND clicks >= 0 AND cost >= 0
    AND length(ad_name) <= 255
    AND coalesce(length(label), 0) <= 32
    AND length(device) <= 50
    AND length(geo) <= 100
    AND account_id IN (SELECT unit_id FROM ad_units WHERE unit_level = 'account')
    AND sub_account_id IN (SELECT unit_id FROM ad_units WHERE unit_level = 'sub_account')
    AND portfolio_id IN (SELECT unit_id FROM ad_units WHERE unit_level = 'portfolio')
    AND campaign_id IN (SELECT unit_id FROM ad_units WHERE unit_level = 'campaign')
    AND ad_group_id IN (SELECT unit_id FROM ad_units WHERE unit_level = 'ad_group')
