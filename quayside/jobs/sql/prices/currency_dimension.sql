-- uses: answered_responses
WITH lists AS (
    SELECT doc, row_number() OVER (ORDER BY fetched_at DESC, response_id DESC) AS age
    FROM answered_responses
    WHERE endpoint = 'currencies'
        AND json_type(doc) = 'OBJECT'
        AND NOT list_has_any(json_keys(doc), ['error', 'errors'])
)
SELECT code AS currency_code,
    arg_min(doc ->> code, age) AS currency_name,
    min(age) = 1 AS is_current
FROM (SELECT *, unnest(json_keys(doc)) AS code FROM lists)
WHERE json_type(doc, code) = 'VARCHAR'
GROUP BY code
