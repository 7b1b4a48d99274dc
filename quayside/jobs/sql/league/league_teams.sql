-- uses: first_entries
SELECT run_id, source, name_key, league,
    coalesce(entry ->> '$.team.id', entry ->> '$.team_key') AS team_id,
    try_cast(
        regexp_extract(
            coalesce(entry ->> '$.team.founded', entry ->> '$.team_founded'), '^\d{1,4}$'
        )
        AS INT
    ) AS founded_year,
    coalesce(entry ->> '$.venue.name', entry ->> '$.venue.venue_name') AS stadium_name,
    coalesce(entry ->> '$.venue.city', entry ->> '$.venue.venue_city') AS city
FROM first_entries
WHERE endpoint = 'teams'
