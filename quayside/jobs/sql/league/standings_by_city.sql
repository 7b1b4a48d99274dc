-- uses: current_standings
SELECT source, season, city,
    count(*) AS n_teams,
    sum(points)::BIGINT AS points,
    sum(games_played)::BIGINT AS games_played,
    sum(points) / nullif(sum(games_played), 0) AS points_per_game
FROM current_standings
WHERE points IS NOT NULL AND games_played IS NOT NULL
GROUP BY source, season, city
