-- uses: price_report
WITH rounded AS (
    SELECT date, ticker, price_type, ticker_currency, currency,
        price::VARCHAR::DECIMAL(38, 6) AS p,
        exchange_rate::VARCHAR::DECIMAL(38, 6) AS r,
        round(p * r, 6) AS converted,
        strftime(date, '%Y%m%d')::INT AS date_id
    FROM price_report
    WHERE greatest(length(ticker), length(ticker_currency), length(currency)) <= 10
)
SELECT concat_ws(':', date_id, price_type, length(ticker), ticker, currency) AS fact_id,
    date_id,
    ticker AS ticker_symbol,
    price_type,
    ticker_currency,
    p::DECIMAL(18, 6) AS price,
    currency AS target_currency,
    r::DECIMAL(18, 6) AS exchange_rate,
    converted::DECIMAL(18, 6) AS currency_price
FROM rounded
WHERE greatest(0, abs(p), abs(r), abs(converted)) < 1000000000000
