-- uses: completed_calls, audit_row_counts
WITH times AS (
    SELECT run_id, min(fetched_at) AS started_at,
        (max(epoch_us(fetched_at) + latency_ms::BIGINT * 1000) - min(epoch_us(fetched_at))) // 1000
            AS processing_time_ms
    FROM api_responses
    WHERE source IN ('league_a', 'league_b')
    GROUP BY run_id
), providers AS (
    SELECT run_id, source, count(*) AS calls, sum(latency_ms) AS latency,
        max(len(items)) FILTER (endpoint = 'teams') AS teams
    FROM completed_calls
    GROUP BY run_id, source
)
SELECT run_id, started_at, processing_time_ms,
    coalesce(sum(calls), 0)::INT AS api_call_count,
    if(api_call_count = 4, 0, 100)::DOUBLE AS error_rate,
    sum(if(source = 'league_a' AND calls = 2, latency, 0))::BIGINT AS a_latency_ms,
    sum(if(source = 'league_b' AND calls = 2, latency, 0))::BIGINT AS b_latency_ms,
    sum(if(source = 'league_a' AND calls = 2, teams, 0))::BIGINT AS a_raw_teams,
    sum(if(source = 'league_b' AND calls = 2, teams, 0))::BIGINT AS b_raw_teams,
    a_rows AS a_exported,
    b_rows AS b_exported,
    if(api_call_count = 4, 'SUCCESS', 'PARTIAL_WARNING') AS execution_status
FROM times
JOIN audit_row_counts USING (run_id)
LEFT JOIN providers USING (run_id)
GROUP BY run_id, started_at, processing_time_ms, a_rows, b_rows
