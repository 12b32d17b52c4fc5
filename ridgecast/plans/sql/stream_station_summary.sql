-- uses: sent_observations AS raw_rows, latest_conditions
SELECT * FROM latest_conditions
