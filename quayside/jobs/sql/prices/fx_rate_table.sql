-- uses: answered_responses
WITH chosen AS (
    SELECT upper(request_key) AS base, request_date AS date, doc -> '$.rates' AS rates
    FROM answered_responses
    WHERE endpoint = 'rates' AND request_date IS NOT NULL AND len(json_keys(doc, '$.rates')) > 0
    QUALIFY
        row_number() OVER (PARTITION BY base, date ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT base, date, currency,
    CASE
        WHEN json_type(rates, currency) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (rates ->> currency)::DOUBLE
    END AS exchange_rate
FROM (SELECT *, unnest(json_keys(rates)) AS currency FROM chosen)
