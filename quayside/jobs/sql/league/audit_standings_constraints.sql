-- uses: harmonize_standings
WITH flags AS (
    SELECT source,
        count(*) OVER (PARTITION BY run_id, source, team_id) > 1 AS repeated_team_id,
        season IS NULL OR list_count(figures) < 8 AS null_required,
        length(team_id) > 50 OR length(team_name) > 100 OR length(stadium_name) > 150
            OR length(city) > 100 AS too_long,
        list_min(figures) < 0 AS negative,
        games_played <> wins::BIGINT + draws + losses AS games_mismatch
    FROM (
        SELECT *,
            [table_position, points, games_played, wins, draws, losses, goals_for, goals_against]
                AS figures
        FROM harmonize_standings
    )
), rules AS (
    SELECT source,
        unnest(['repeated_team_id', 'null_required', 'too_long', 'negative', 'games_mismatch'])
            AS rule
    FROM (VALUES ('league_a'), ('league_b')) sources(source)
)
SELECT source, rule, count(*) FILTER (broken) AS violations, count(checks.rule) AS n_rows
FROM rules
LEFT JOIN (
    FROM flags UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (source))))
) checks USING (source, rule)
GROUP BY source, rule
