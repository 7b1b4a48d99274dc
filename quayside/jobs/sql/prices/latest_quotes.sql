-- The latest usable quote of each ticker and date.
-- uses: answered_responses
SELECT doc ->> '$.symbol' AS ticker, try_cast(doc ->> '$.from' AS DATE) AS date, doc
FROM answered_responses
WHERE endpoint = 'quote'
    AND json_exists(doc, '$.open')
    AND json_exists(doc, '$.close')
    AND json_type(doc, '$.symbol') = 'VARCHAR'
    AND regexp_full_match(doc ->> '$.from', '\d{4}-\d\d-\d\d')
    AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, response_id DESC) = 1
