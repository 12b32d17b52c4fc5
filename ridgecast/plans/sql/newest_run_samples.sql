-- Each station's newest run, read at 08:00 UTC.
-- uses: stored_run_samples
SELECT * REPLACE (TIME '08:00' AS clock)
FROM stored_run_samples
QUALIFY run_date = max(run_date) OVER (PARTITION BY station)
