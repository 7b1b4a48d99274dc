SELECT job_id,
    concat_ws(
        chr(10),
        'Profile: mid-level data engineer',
        'Rule: reject senior and management roles',
        'Title: ' || title,
        'Company: ' || company,
        'Description:',
        description,
        'Answer in JSON with match_score, key_technologies, fit_reasons and action_item.'
    ) AS prompt
FROM job_store
WHERE status = 'scraped' AND description <> ''
