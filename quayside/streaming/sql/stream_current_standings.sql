-- uses: current_standings
SELECT * FROM current_standings
