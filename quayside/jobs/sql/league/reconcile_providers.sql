-- uses: harmonize_standings
WITH paired AS (
    SELECT run_id, team_name, a.source AS a_source, b.source AS b_source,
        a.points AS a_points, b.points AS b_points,
        concat_ws(',',
            if(a.table_position IS DISTINCT FROM b.table_position, 'table_position', NULL),
            if(a.points IS DISTINCT FROM b.points, 'points', NULL),
            if(a.games_played IS DISTINCT FROM b.games_played, 'games_played', NULL),
            if(a.wins IS DISTINCT FROM b.wins, 'wins', NULL),
            if(a.draws IS DISTINCT FROM b.draws, 'draws', NULL),
            if(a.losses IS DISTINCT FROM b.losses, 'losses', NULL),
            if(a.goals_for IS DISTINCT FROM b.goals_for, 'goals_for', NULL),
            if(a.goals_against IS DISTINCT FROM b.goals_against, 'goals_against', NULL)
        ) AS unequal
    FROM (FROM harmonize_standings WHERE source = 'league_a') a
    FULL JOIN (FROM harmonize_standings WHERE source = 'league_b') b USING (run_id, team_name)
)
SELECT run_id, team_name,
    CASE
        WHEN b_source IS NULL THEN 'only_a'
        WHEN a_source IS NULL THEN 'only_b'
        WHEN unequal = '' THEN 'same'
        ELSE 'different'
    END AS verdict,
    if(verdict IN ('same', 'different'), unequal, NULL) AS differing,
    a_points,
    b_points
FROM paired
