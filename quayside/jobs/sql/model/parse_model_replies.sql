WITH parts AS (
    SELECT *,
        CASE WHEN json_valid(body) THEN body -> '$.candidates[0].content.parts[0].text' END AS part
    FROM model_replies
), cleaned AS (
    SELECT *,
        regexp_extract(
            CASE WHEN json_type(part) = 'VARCHAR' THEN part ->> '$' END,
            '(?s)^[\t-\r\x85\pZ]*(?:```json|```)?[\t-\r\x85\pZ]*(.*?)'
                || '[\t-\r\x85\pZ]*(?:```)?[\t-\r\x85\pZ]*$',
            1
        ) AS text
    FROM parts
)
SELECT reply_id, task, subject,
    CASE
        WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
        WHEN text IS NULL THEN 'no_text'
        WHEN NOT (json_valid(text) AND starts_with(text, '{')) THEN 'not_object'
        ELSE 'ok'
    END AS outcome,
    if(outcome = 'ok', text, NULL) AS payload
FROM cleaned
