SELECT DISTINCT run_id, started_at, processing_time_ms, api_call_count, error_rate,
    source_latency.a_ms AS a_latency_ms,
    source_latency.b_ms AS b_latency_ms,
    record_counts.a_raw_teams,
    record_counts.b_raw_teams,
    record_counts.a_exported,
    record_counts.b_exported,
    CASE WHEN error_rate = 0 THEN 'SUCCESS' ELSE 'PARTIAL_WARNING' END AS execution_status
FROM run_log
