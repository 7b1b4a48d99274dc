-- uses: completed_calls, league_teams, league_standings
SELECT run_id, source, s.league,
    coalesce(team_id, 'Unknown') AS team_id,
    coalesce(array_to_string(
        [upper(word[1]) || word[2:] FOR word IN regexp_extract_all(name_key, '\pL+|\PL+')], ''
    ), '') AS team_name,
    founded_year,
    coalesce(stadium_name, 'Unknown') AS stadium_name,
    coalesce(city, 'Unknown') AS city,
    season, table_position, points, games_played, wins, draws, losses, goals_for, goals_against,
    date_trunc('second', fetched_at) AS ingested_at
FROM league_standings s
LEFT JOIN league_teams USING (run_id, source, name_key)
WHERE run_id IN (SELECT run_id FROM completed_calls GROUP BY run_id HAVING count(*) = 4)
