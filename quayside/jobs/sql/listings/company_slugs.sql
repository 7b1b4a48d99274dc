-- DuckDB lower-cases letter by letter, so the dotted I and the final sigma are handled first.
WITH companies AS (
    SELECT company, count(*) AS n_listings,
        lower(regexp_replace(replace(company, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
            AS lowered
    FROM job_store
    GROUP BY company
)
SELECT company,
    regexp_replace(lowered, '[^\pL\pN]', '_', 'g') AS file_slug,
    trim(regexp_replace(lowered, '[^a-z0-9]+', '-', 'g'), '-') AS repo_slug,
    n_listings,
    count(*) OVER (PARTITION BY file_slug) AS n_sharing
FROM companies
