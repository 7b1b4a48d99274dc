SELECT job_id, match_score,
    CASE
        WHEN match_score < 8 THEN 'skipped'
        WHEN job_id IN (
            SELECT request_key FROM api_responses
            WHERE source = 'chat' AND endpoint = 'send' AND status_code = 200
        ) THEN 'notified'
        ELSE 'notified_console'
    END AS new_status
FROM job_store
WHERE status = 'scored' AND match_score IS NOT NULL
