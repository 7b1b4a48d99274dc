-- uses: rule_scores
SELECT job_id, rule_score AS match_score, penalized, labels AS key_technologies,
    if(penalized, 'The role reads as more senior than the profile.', 'The level suits the profile.')
        || ' Shared tools: ' || if(labels = '', 'none', labels) || '.' AS fit_reasons,
    if(
        penalized,
        'Pass on this one unless its level is open to discussion.',
        'Apply with a CV that leads with the shared tools.'
    ) AS action_item
FROM rule_scores
WHERE status = 'scraped'
