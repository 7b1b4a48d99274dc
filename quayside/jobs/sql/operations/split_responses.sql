-- uses: answered_responses
SELECT r.response_id, r.source, r.endpoint,
    CASE
        WHEN r.status_code IS DISTINCT FROM 200 THEN 'bad_status'
        WHEN doc IS NULL OR json_type(doc) NOT IN ('OBJECT', 'ARRAY') THEN 'invalid_json'
        WHEN (doc -> '$.errors')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
            OR (doc -> '$.error')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
            THEN 'error_envelope'
        ELSE 'accepted'
    END AS outcome
FROM api_responses r
LEFT JOIN answered_responses USING (response_id)
