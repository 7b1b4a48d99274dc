-- uses: decoded_listings
WITH worded AS (
    SELECT job_id,
        if(match_score >= 9, '🔥', '🚀') AS icon,
        coalesce(technologies, '') AS stack,
        [
            icon || ' ' || match_score || '/10 ' || title || ' at ' || company,
            'Fit: ' || coalesce(fit_reasons, 'No reasons provided.'),
            'Stack: ' || stack,
            'Action: ' || coalesce(action_item, 'No action items.'),
            link
        ] AS lines
    FROM decoded_listings
    WHERE status = 'scored' AND match_score >= 8
), escaped AS (
    SELECT *, [
        line.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
        FOR line IN lines
    ] AS safe
    FROM worded
)
SELECT job_id, icon, stack,
    array_to_string(lines, chr(10)) AS plain,
    concat_ws(
        chr(10), '<b>' || safe[1] || '</b>', safe[2], safe[3], safe[4],
        '<a href="' || safe[5] || '">Open</a>'
    ) AS html
FROM escaped
