-- One row per price key of a quote, with the number as text, or null if it is no number.
-- uses: latest_quotes
SELECT ticker, date,
    CASE key WHEN 'afterHours' THEN 'after_hours' WHEN 'preMarket' THEN 'pre_market' ELSE key END
        AS price_type,
    CASE WHEN json_type(doc, key) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN doc ->> key END AS written
FROM (SELECT *, unnest(json_keys(doc)) AS key FROM latest_quotes)
WHERE key IN ('open', 'high', 'low', 'close', 'afterHours', 'preMarket')
