-- uses: harmonize_standings
SELECT *, coalesce(computed_position = table_position, false) AS agrees
FROM (
    SELECT run_id, source, team_name, points,
        goals_for::BIGINT - goals_against AS goal_difference,
        goals_for,
        table_position,
        rank() OVER (
            PARTITION BY run_id, source
            ORDER BY points DESC NULLS LAST, goal_difference DESC NULLS LAST,
                goals_for DESC NULLS LAST
        )::INT AS computed_position
    FROM harmonize_standings
)
