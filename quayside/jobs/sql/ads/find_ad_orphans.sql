WITH nodes AS (
    SELECT 'ad' AS level, ad_id AS id,
        [account_id, sub_account_id, portfolio_id, campaign_id, ad_group_id] AS ids
    FROM ad_feed
    UNION ALL
    SELECT unit_level, unit_id, [account_id, sub_account_id, portfolio_id, campaign_id]
    FROM ad_units
), links AS (
    SELECT *, unnest(range(1, list_position(levels, level))) AS step
    FROM (
        SELECT *, ['account', 'sub_account', 'portfolio', 'campaign', 'ad_group', 'ad'] AS levels
        FROM nodes
    )
)
SELECT DISTINCT c.level AS child_level, c.id AS child_id, levels[step] AS ref_level,
    c.ids[step] AS ref_id,
    CASE
        WHEN c.ids[step] IS NULL THEN 'null_key'
        WHEN target.id IS NULL THEN 'orphan'
        WHEN levels[step] <> parent.level AND parent.ids[step] <> c.ids[step] THEN 'mismatch'
    END AS problem
FROM links c
LEFT JOIN nodes target ON target.level = levels[step] AND target.id = c.ids[step]
LEFT JOIN nodes parent
    ON parent.level = levels[list_position(levels, c.level) - 1]
    AND parent.id = c.ids[list_position(levels, c.level) - 1]
WHERE problem IS NOT NULL
