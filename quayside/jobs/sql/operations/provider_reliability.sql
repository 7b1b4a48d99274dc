-- uses: split_responses
WITH requests AS (
    SELECT source, endpoint,
        (min(fetched_at) AT TIME ZONE 'UTC')::DATE AS day,
        count(*) AS attempts,
        count(*) FILTER (status_code = 429) AS throttled,
        bool_or(outcome = 'accepted') AS succeeded,
        first(outcome ORDER BY fetched_at, response_id) AS first_outcome
    FROM api_responses
    JOIN split_responses USING (response_id, source, endpoint)
    GROUP BY run_id, source, endpoint, request_key, request_date
)
SELECT day, source, endpoint,
    count(*) AS n_requests,
    sum(attempts)::BIGINT AS n_attempts,
    sum(throttled)::BIGINT AS n_throttled,
    count(*) FILTER (NOT succeeded) AS n_failed,
    count(*) FILTER (succeeded AND first_outcome <> 'accepted') AS n_recovered
FROM requests
GROUP BY ALL
