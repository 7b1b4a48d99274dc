SELECT job_id,
    split_part(link, '?', 1) AS clean_link,
    coalesce(
        nullif(regexp_extract(link, '(?s)/view/.*?([0-9]+)', 1), ''),
        nullif(regexp_extract(link, 'currentJobId=([0-9]+)', 1), '')
    ) AS link_id,
    coalesce(link_id = job_id, false) AS id_matches
FROM job_store
