-- uses: price_report
SELECT * FROM price_report WHERE currency IN ('EUR', 'GBP')
