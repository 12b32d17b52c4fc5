-- uses: current_samples
SELECT station, layer, valid_time, arg_max(value, run_date) AS value, max(run_date) AS run_date, count(*) AS runs
FROM current_samples
GROUP BY station, layer, valid_time
