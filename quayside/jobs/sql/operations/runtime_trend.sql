SELECT run_id, league, started_at,
    row_number() OVER runs AS run_number,
    processing_time_ms,
    avg(processing_time_ms) OVER (runs ROWS 6 PRECEDING) AS moving_mean_ms,
    processing_time_ms::BIGINT - lag(processing_time_ms) OVER runs AS change_ms
FROM (SELECT DISTINCT * FROM run_log WHERE processing_time_ms IS NOT NULL)
WINDOW runs AS (PARTITION BY league ORDER BY started_at, run_id)
