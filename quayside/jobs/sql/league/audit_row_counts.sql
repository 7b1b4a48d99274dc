-- uses: harmonize_standings
SELECT run_id,
    count(*) FILTER (source = 'league_a') AS a_rows,
    count(*) FILTER (source = 'league_b') AS b_rows,
    a_rows = 20 AND b_rows = 20 AS passed
FROM (SELECT DISTINCT run_id FROM api_responses WHERE source IN ('league_a', 'league_b'))
LEFT JOIN harmonize_standings USING (run_id)
GROUP BY run_id
