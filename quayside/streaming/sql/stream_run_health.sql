SELECT time_bucket(INTERVAL 1 HOUR, started_at) AS window_start,
    count(*) AS n_runs,
    count(*) FILTER (execution_status = 'FAILED') AS n_failed,
    coalesce(sum(api_call_count), 0)::BIGINT AS api_calls,
    avg(processing_time_ms) AS mean_time_ms,
    max(processing_time_ms) AS max_time_ms,
    n_failed * 10 > n_runs AS alert
FROM (SELECT DISTINCT * FROM run_log)
GROUP BY window_start
