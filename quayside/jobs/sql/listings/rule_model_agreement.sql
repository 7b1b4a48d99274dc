-- uses: rule_scores
SELECT stored_score AS model_score, rule_score,
    count(*) AS n_listings,
    count(*) / sum(count(*)) OVER () AS share,
    (stored_score >= 8) = (rule_score >= 8) AS same_route
FROM rule_scores
WHERE stored_score IS NOT NULL
GROUP BY stored_score, rule_score
