WITH found AS (
    SELECT job_id, [
        term
        FOR term IN [
            'dbt', 'airflow', 'bigquery', 'pyspark', 'pandas', 'docker', 'sql', 'data modeling',
            'analytics engineering'
        ]
        IF contains(lower(description), term)
    ] AS hits
    FROM job_store
    WHERE description IS NOT NULL
)
SELECT job_id,
    coalesce(array_to_string(hits, ', '), '') AS keywords,
    if(
        len(hits) = 0,
        'Python, SQL, dbt',
        array_to_string([if(hit = 'dbt', hit, upper(hit[1]) || hit[2:]) FOR hit IN hits[:3]], ', ')
    ) AS top_stack,
    CASE WHEN 'airflow' IN hits THEN 'airflow' WHEN 'dbt' IN hits THEN 'dbt' ELSE 'general' END
        AS theme
FROM found
