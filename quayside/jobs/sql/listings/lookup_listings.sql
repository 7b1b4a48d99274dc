-- uses: decoded_listings
SELECT job_id, title, company, status, match_score, technologies, len(items)::INT AS n_technologies
FROM decoded_listings
WHERE job_id IN (SELECT subject FROM model_replies WHERE task = 'score')
