-- uses: unique_events
WITH marked AS (
    SELECT *, row_number() OVER visits AS place,
        event_time > lag(event_time) OVER visits + INTERVAL 30 MINUTE AS after_gap
    FROM unique_events
    WHERE event_type IN ('view', 'click') AND user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW visits AS (PARTITION BY user_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY place) AS session
    FROM marked
)
SELECT arg_min(event_id, place) AS session_id, user_id,
    min(event_time) AS started_at, max(event_time) AS ended_at,
    arg_min_null(chart, place) AS entry_chart, arg_min_null(device, place) AS device,
    count(*) FILTER (event_type = 'view') AS n_views,
    count(*) FILTER (event_type = 'click') AS n_clicks,
    count(DISTINCT chart) AS n_charts,
    coalesce(max(place) FILTER (event_type = 'click') > min(place) FILTER (event_type = 'view'),
        false) AS converted
FROM numbered
GROUP BY user_id, session
