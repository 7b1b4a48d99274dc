-- uses: price_report
SELECT * FROM price_report
