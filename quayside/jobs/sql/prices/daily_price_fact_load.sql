-- uses: latest_quotes, written_prices
WITH wide AS (
    SELECT ticker, date,
        max(abs(price)) AS largest,
        max(price) FILTER (price_type = 'open') AS open,
        max(price) FILTER (price_type = 'close') AS close,
        max(price) FILTER (price_type = 'high') AS high,
        max(price) FILTER (price_type = 'low') AS low,
        max(price) FILTER (price_type = 'after_hours') AS after_hours,
        max(price) FILTER (price_type = 'pre_market') AS pre_market
    FROM (SELECT *, written::DECIMAL(38, 2) AS price FROM written_prices)
    GROUP BY ticker, date
)
SELECT date,
    doc ->> '$.status' AS status,
    ticker AS symbol,
    open::DECIMAL(10, 2) AS open_price,
    close::DECIMAL(10, 2) AS close_price,
    high::DECIMAL(10, 2) AS high_price,
    low::DECIMAL(10, 2) AS low_price,
    after_hours::DECIMAL(10, 2) AS after_hours_price,
    pre_market::DECIMAL(10, 2) AS pre_market_price,
    try_cast(doc ->> '$.volume' AS BIGINT) AS volume
FROM wide
JOIN latest_quotes USING (ticker, date)
WHERE open + close + high + low IS NOT NULL
    AND largest < 100000000
    AND length(ticker) <= 10
    AND length(status) <= 50
    AND json_type(doc, '$.volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND volume = try_cast(doc ->> '$.volume' AS DOUBLE)
