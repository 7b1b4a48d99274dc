-- The responses with status 200 and a valid JSON body, which is in the column doc.
SELECT * FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM api_responses
    WHERE status_code = 200
)
WHERE doc IS NOT NULL
