-- The latest accepted response of each run, provider and endpoint, with its list.
-- uses: answered_responses
SELECT run_id, source, endpoint, request_key AS league, season, fetched_at, latency_ms,
    CASE source WHEN 'league_a' THEN doc -> '$.response[*]' ELSE doc -> '$[*]' END AS items
FROM answered_responses
WHERE endpoint IN ('teams', 'standings')
    AND CASE source
        WHEN 'league_a' THEN json_type(doc) = 'OBJECT'
            AND coalesce((doc -> '$.errors')::VARCHAR, 'null') IN ('null', '""', '[]', '{}')
        WHEN 'league_b' THEN json_type(doc) = 'ARRAY'
    END
QUALIFY row_number() OVER (
    PARTITION BY run_id, source, endpoint ORDER BY fetched_at DESC, response_id DESC
) = 1
