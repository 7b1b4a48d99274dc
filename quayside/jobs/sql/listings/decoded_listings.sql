-- The store with its technologies as a list, where they are a JSON array of strings, and as text.
SELECT *,
    CASE
        WHEN json_type(doc) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(doc, '$[*]'))
            THEN doc ->> '$[*]'
    END AS items,
    if(len(items) = 0, '', coalesce(array_to_string(items, ', '), key_technologies)) AS technologies
FROM (
    SELECT *, CASE WHEN json_valid(key_technologies) THEN key_technologies::JSON END AS doc
    FROM job_store
)
