-- uses: harmonize_standings
WITH exported AS (
    SELECT * REPLACE (
        nullif(league, '') AS league, nullif(team_id, '') AS team_id,
        nullif(team_name, '') AS team_name, nullif(stadium_name, '') AS stadium_name,
        nullif(city, '') AS city)
    FROM harmonize_standings
    QUALIFY count(*) OVER (PARTITION BY run_id, source, team_id) = 1
)
SELECT source, league, season, team_id, team_name, founded_year, stadium_name, city,
    table_position, points, games_played, wins, draws, losses, goals_for, goals_against,
    ingested_at, run_id
FROM exported
WHERE team_id <> 'Unknown' AND length(team_id) <= 50 AND length(team_name) <= 100
    AND length(coalesce(stadium_name, '')) <= 150 AND length(coalesce(city, '')) <= 100
    AND list_count([season, table_position, points, games_played, wins, draws, losses, goals_for,
        goals_against]) = 9
QUALIFY row_number() OVER (
    PARTITION BY source, league, season, team_id ORDER BY ingested_at DESC, run_id DESC) = 1
