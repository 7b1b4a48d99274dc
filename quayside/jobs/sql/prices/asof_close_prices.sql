-- uses: quote_prices_long, stock_dimension, fx_rate_table
SELECT ticker, q.date, currency, ticker_currency, price, r.date AS rate_date, exchange_rate,
    price * exchange_rate AS currency_price
FROM quote_prices_long q
JOIN stock_dimension ON ticker_symbol = ticker
JOIN fx_rate_table r ON base = ticker_currency AND r.date BETWEEN q.date - 7 AND q.date
WHERE price_type = 'close' AND price IS NOT NULL AND exchange_rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, q.date, currency ORDER BY r.date DESC) = 1
