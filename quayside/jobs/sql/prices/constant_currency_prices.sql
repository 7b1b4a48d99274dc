-- uses: quote_prices_long, stock_dimension, fx_rate_table
SELECT q.date, ticker, price_type, ticker_currency, price, currency, exchange_rate,
    price * exchange_rate AS currency_price,
    r.date AS rate_date
FROM quote_prices_long q
JOIN stock_dimension ON ticker_symbol = ticker
JOIN (SELECT * FROM fx_rate_table QUALIFY date = max(date) OVER (PARTITION BY base)) r
    ON base = ticker_currency
