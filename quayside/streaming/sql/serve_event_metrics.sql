-- uses: backfill_event_metrics, stream_event_metrics
SELECT window_start, chart, 'backfill' AS origin, n_views, n_clicks, n_late
FROM backfill_event_metrics
WHERE window_start < TIMESTAMPTZ '2025-03-01 00:00:00+00'
UNION ALL
SELECT window_start, chart, 'live', n_views, n_clicks, 0
FROM stream_event_metrics
WHERE window_start >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
