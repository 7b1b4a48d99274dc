-- uses: latest_quotes, stock_dimension, price_report
WITH requests AS (
    SELECT request_key AS ticker, request_date AS date, count(*) AS attempts
    FROM api_responses
    WHERE endpoint = 'quote' AND request_date IS NOT NULL
    GROUP BY ALL
), reported AS (
    SELECT ticker, date, bool_or(currency_price IS NULL) AS has_null FROM price_report GROUP BY ALL
)
SELECT ticker, date,
    CASE
        WHEN doc IS NULL THEN 'no_quote'
        WHEN ticker_currency IS NULL THEN 'no_currency'
        WHEN has_null IS NULL THEN 'no_rates'
        WHEN has_null THEN 'null_value'
    END AS reason,
    attempts
FROM requests
LEFT JOIN latest_quotes USING (ticker, date)
LEFT JOIN reported USING (ticker, date)
LEFT JOIN stock_dimension ON ticker_symbol = ticker
WHERE reason IS NOT NULL
