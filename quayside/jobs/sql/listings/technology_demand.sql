-- uses: decoded_listings
WITH named AS (
    SELECT DISTINCT job_id, company, match_score,
        lower(regexp_replace(item, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS technology
    FROM (SELECT *, unnest(items) AS item FROM decoded_listings)
)
SELECT technology,
    count(*) AS n_listings,
    count(DISTINCT company) AS n_companies,
    count(*) FILTER (match_score >= 8) AS n_matches,
    avg(match_score) AS mean_score
FROM named
WHERE technology <> ''
GROUP BY technology
