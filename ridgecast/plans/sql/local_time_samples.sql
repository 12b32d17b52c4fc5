-- uses: stored_run_samples
SELECT * REPLACE (valid_time - INTERVAL 8 HOUR AS valid_time) FROM stored_run_samples
