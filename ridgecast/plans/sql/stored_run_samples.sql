-- The current samples, and a row without a value for each run and station, read at midnight UTC.
-- uses: current_samples
SELECT *, TIME '00:00' AS clock
FROM (FROM current_samples UNION ALL BY NAME SELECT DISTINCT run_date, station FROM forecast_samples)
