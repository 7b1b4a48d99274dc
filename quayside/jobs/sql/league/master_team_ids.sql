-- uses: league_teams
WITH RECURSIVE sightings AS (
    SELECT DISTINCT source, team_id, source || ':' || team_id AS node, league, name_key
    FROM league_teams
    WHERE team_id <> ''
), links AS (
    SELECT DISTINCT a.node, b.node AS neighbour
    FROM sightings a
    JOIN sightings b USING (league, name_key)
    WHERE name_key <> ''
), reachable AS (
    SELECT source, team_id, node FROM sightings
    UNION
    SELECT source, team_id, neighbour FROM reachable JOIN links USING (node)
)
SELECT source, team_id, min(node) AS master_id, count(*) AS n_ids FROM reachable GROUP BY ALL
