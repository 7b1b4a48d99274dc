-- uses: completed_calls
SELECT run_id, source,
    len(t.items)::INT AS n_teams,
    len(s.items)::INT AS n_standings,
    coalesce(t.items[1] ->> '$.team.name', t.items[1] ->> '$.team_name') AS first_team,
    coalesce(t.items[-1] ->> '$.team.name', t.items[-1] ->> '$.team_name') AS last_team
FROM completed_calls t
JOIN completed_calls s USING (run_id, source)
WHERE t.endpoint = 'teams' AND s.endpoint = 'standings'
