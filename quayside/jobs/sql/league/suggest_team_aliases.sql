-- DuckDB counts edits in bytes, so each pair is first respelt with one byte per code point.
-- uses: league_teams, league_standings
WITH unknown AS (
    SELECT league, name_key, count(*) AS n_rows
    FROM league_standings
    WHERE name_key <> '' AND name_key NOT IN (SELECT canonical FROM team_aliases)
    GROUP BY ALL
), known AS (
    SELECT league, name_key AS candidate
    FROM (
        SELECT league, name_key FROM league_standings
        UNION
        SELECT league, name_key FROM league_teams
    )
    WHERE name_key IN (SELECT canonical FROM team_aliases)
), pairs AS (
    SELECT league, name_key, candidate,
        name_key || candidate AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(translate(name_key, letters, bytes), translate(candidate, letters, bytes))
            AS distance
    FROM unknown
    JOIN known USING (league)
    WHERE abs(length(name_key) - length(candidate)) <= 3
)
SELECT league, name_key, n_rows,
    first(candidate ORDER BY distance, candidate) AS suggestion,
    min(distance)::INT AS distance
FROM unknown
LEFT JOIN (FROM pairs WHERE distance <= 3) USING (league, name_key)
GROUP BY league, name_key, n_rows
