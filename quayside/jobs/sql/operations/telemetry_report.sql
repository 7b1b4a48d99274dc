WITH runs AS (
    SELECT DISTINCT run_id, started_at, source_latency.*, record_counts.*,
        CASE
            WHEN execution_status = 'FAILED' THEN 'failed'
            WHEN error_rate = 0 THEN 'success'
            ELSE 'warning'
        END AS status
    FROM run_log
)
SELECT (started_at AT TIME ZONE 'UTC')::DATE AS day,
    count(*) AS n_runs,
    avg((status = 'success')::INT) AS success_share,
    avg((status = 'warning')::INT) AS warning_share,
    avg((status = 'failed')::INT) AS failed_share,
    (coalesce(sum(a_raw_teams), 0) + coalesce(sum(b_raw_teams), 0))::BIGINT AS raw_rows,
    (coalesce(sum(a_exported), 0) + coalesce(sum(b_exported), 0))::BIGINT AS exported_rows,
    avg(a_ms) FILTER (a_ms > 0) AS a_mean_ms,
    quantile_cont(a_ms, 0.95) FILTER (a_ms > 0) AS a_p95_ms,
    avg(b_ms) FILTER (b_ms > 0) AS b_mean_ms,
    quantile_cont(b_ms, 0.95) FILTER (b_ms > 0) AS b_p95_ms
FROM runs
GROUP BY ALL
