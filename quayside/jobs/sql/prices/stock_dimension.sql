-- uses: answered_responses
WITH answers AS (
    SELECT request_key, fetched_at, response_id,
        upper(doc ->> '$.results.currency_name') AS currency
    FROM answered_responses
    WHERE endpoint = 'ticker'
        AND json_type(doc, '$.results.currency_name') = 'VARCHAR'
        AND currency <> ''
)
SELECT request_key AS ticker_symbol,
    last(currency ORDER BY fetched_at, response_id) AS ticker_currency,
    count(DISTINCT currency) AS n_currencies
FROM (SELECT DISTINCT request_key FROM api_responses WHERE endpoint IN ('ticker', 'quote'))
LEFT JOIN answers USING (request_key)
GROUP BY request_key
