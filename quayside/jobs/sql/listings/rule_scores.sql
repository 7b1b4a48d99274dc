-- The keyword score of every listing that has a description.
WITH matched AS (
    SELECT job_id, status, match_score AS stored_score,
        lower(title || ' ' || description) AS text,
        contains(text, 'python') AS python,
        contains(text, 'dbt') AS dbt,
        contains(text, 'airflow') AS airflow,
        regexp_matches(text, 'bigquery|sql') AS sql,
        contains(text, 'docker') AS docker,
        contains(text, 'spark') AS spark,
        regexp_matches(text, 'senior|lead|staff|architect|principal|manager|head')
            OR regexp_matches(text, '(7|8|10)( years|\+)') AS penalized
    FROM job_store
    WHERE description <> ''
)
SELECT job_id, status, stored_score, penalized,
    2 * (python::INT + dbt::INT + airflow::INT) + sql::INT + docker::INT + spark::INT AS weight,
    if(penalized, greatest(weight - 3, 1), least(weight + 2, 10)) AS rule_score,
    concat_ws(', ',
        if(python, 'Python', NULL), if(dbt, 'dbt', NULL), if(airflow, 'Airflow', NULL),
        if(sql, 'SQL/BigQuery', NULL), if(docker, 'Docker', NULL), if(spark, 'PySpark', NULL)
    ) AS labels
FROM matched
