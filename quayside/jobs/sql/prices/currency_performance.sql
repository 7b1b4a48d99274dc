-- uses: price_report
SELECT ticker, currency,
    count(*) AS n_days,
    min(date) AS first_date,
    max(date) AS last_date,
    arg_max(price, date) / arg_min(price, date) AS price_growth,
    arg_max(exchange_rate, date) / arg_min(exchange_rate, date) AS rate_growth,
    arg_max(currency_price, date) / arg_min(currency_price, date) AS total_growth
FROM price_report
WHERE price_type = 'close' AND price > 0 AND exchange_rate > 0
GROUP BY ticker, currency
