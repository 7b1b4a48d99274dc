-- uses: first_entries
WITH figured AS (
    SELECT *,
        CASE source
            WHEN 'league_a' THEN [
                CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN try_cast(v AS INT) END
                FOR v IN json_extract(entry, [
                    '$.rank', '$.points', '$.all.played', '$.all.win', '$.all.draw', '$.all.lose',
                    '$.all.goals.for', '$.all.goals.against'
                ])
            ]
            ELSE [
                coalesce(try_cast(trunc(try_cast(
                    regexp_extract(v, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE
                )) AS INT), 0)
                FOR v IN json_extract_string(entry, [
                    'overall_league_position', 'overall_league_PTS', 'overall_league_payed',
                    'overall_league_W', 'overall_league_D', 'overall_league_L',
                    'overall_league_GF', 'overall_league_GA'
                ])
            ]
        END AS f
    FROM first_entries
    WHERE endpoint = 'standings'
)
SELECT run_id, source, name_key, league, season, f[1] AS table_position, f[2] AS points,
    f[3] AS games_played, f[4] AS wins, f[5] AS draws, f[6] AS losses, f[7] AS goals_for,
    f[8] AS goals_against, fetched_at
FROM figured
