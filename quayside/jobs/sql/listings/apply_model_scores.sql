-- uses: model_answers
WITH scores AS (
    SELECT subject, try_cast(doc ->> '$.match_score' AS INT) AS score, doc,
        [item ->> '$' FOR item IN json_extract(doc, '$.key_technologies[*]')
            IF json_type(item) = 'VARCHAR'] AS names
    FROM model_answers
    WHERE task = 'score' AND json_type(doc, '$.match_score') = 'UBIGINT' AND score BETWEEN 1 AND 10
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY received_at DESC, reply_id DESC) = 1
)
SELECT job_id,
    score IS NOT NULL AS updated,
    if(updated, 'scored', status) AS status,
    coalesce(score, match_score) AS match_score,
    if(updated, coalesce(array_to_string(names, ', '), ''), NULL) AS technologies,
    CASE
        WHEN NOT updated THEN fit_reasons
        WHEN json_type(doc, '$.fit_reasons') = 'VARCHAR' THEN doc ->> '$.fit_reasons'
        ELSE ''
    END AS fit_reasons,
    CASE
        WHEN NOT updated THEN action_item
        WHEN json_type(doc, '$.action_item') = 'VARCHAR' THEN doc ->> '$.action_item'
        ELSE ''
    END AS action_item
FROM job_store
LEFT JOIN scores ON subject = if(status = 'scraped' AND description <> '', job_id, NULL)
