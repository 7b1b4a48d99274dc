-- uses: quote_prices_long, stock_dimension, fx_rate_table
SELECT q.date, ticker, price_type, ticker_currency, price, currency, exchange_rate,
    price * exchange_rate AS currency_price
FROM quote_prices_long q
JOIN stock_dimension ON ticker_symbol = ticker
JOIN fx_rate_table r ON base = ticker_currency AND r.date = q.date
