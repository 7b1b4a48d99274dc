-- uses: price_report
SELECT *,
    currency_price - previous_price AS change,
    change / nullif(previous_price, 0) AS change_ratio
FROM (
    SELECT ticker, price_type, currency, date, currency_price,
        lag(date) OVER series AS previous_date,
        lag(currency_price) OVER series AS previous_price
    FROM price_report
    WHERE currency_price IS NOT NULL
    WINDOW series AS (PARTITION BY ticker, price_type, currency ORDER BY date)
)
