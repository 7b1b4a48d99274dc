-- uses: harmonize_standings
SELECT * FROM harmonize_standings
QUALIFY rank() OVER (PARTITION BY source, league, season ORDER BY ingested_at DESC, run_id DESC) = 1
