-- Each event once.
SELECT DISTINCT * FROM chart_events
