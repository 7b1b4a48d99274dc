-- uses: unique_events
SELECT * FROM unique_events
