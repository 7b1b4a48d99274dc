-- The first entry of each canonical name in each completed call.
-- uses: completed_calls
WITH lists AS (
    SELECT * REPLACE (
        CASE
            WHEN source = 'league_a' AND endpoint = 'standings'
                THEN items[1] -> '$.league.standings[0][*]'
            ELSE items
        END AS items
    )
    FROM completed_calls
), listed AS (
    SELECT * EXCLUDE (items), unnest(items) AS entry, generate_subscripts(items, 1) AS place
    FROM lists
), spelled AS (
    SELECT *,
        regexp_replace(
            lower(coalesce(entry ->> '$.team.name', entry ->> '$.team_name', '')),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        ) AS alias
    FROM listed
)
SELECT run_id, source, endpoint, league, season, fetched_at, entry,
    coalesce(canonical, alias) AS name_key
FROM spelled
LEFT JOIN team_aliases USING (alias)
QUALIFY row_number() OVER (PARTITION BY run_id, source, endpoint, name_key ORDER BY place) = 1
