-- uses: written_prices
SELECT ticker, date, price_type, written::DOUBLE AS price FROM written_prices
