-- uses: valid_ad_rows
SELECT * FROM valid_ad_rows QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ad_id)
