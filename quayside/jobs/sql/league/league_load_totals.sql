-- uses: league_run_metrics
SELECT count(*) AS n_runs,
    count(*) FILTER (error_rate > 0) AS n_failed,
    coalesce(sum(api_call_count), 0)::BIGINT AS api_calls,
    coalesce(sum(a_raw_teams + b_raw_teams), 0)::BIGINT AS raw_teams,
    coalesce(sum(a_exported), 0)::BIGINT AS a_exported,
    coalesce(sum(b_exported), 0)::BIGINT AS b_exported,
    count(*) FILTER (is_odd) AS n_odd_runs,
    max(run_id) FILTER (is_odd) AS last_odd_run
FROM (SELECT *, a_exported <> 20 OR b_exported <> 20 AS is_odd FROM league_run_metrics)
