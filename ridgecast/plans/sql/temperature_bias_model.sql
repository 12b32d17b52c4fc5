-- uses: current_samples, observed_temperature
WITH fits AS (
    SELECT station, count(*) AS n, n >= 10 AND count(DISTINCT value) > 1 AS usable,
        covar_pop(observed, value) / var_pop(value) AS gain, avg(observed) - gain * avg(value) AS shift
    FROM current_samples JOIN observed_temperature USING (station, valid_time)
    WHERE layer = 'det.temp' AND run_date < DATE '2025-01-12' AND valid_time < DATE '2025-01-12'
    GROUP BY station
)
SELECT run_date, station, valid_time, value AS forecast, if(usable, shift + gain * value, value) AS corrected,
    if(usable, shift, 0) AS intercept, if(usable, gain, 1) AS slope, coalesce(n, 0) AS pairs
FROM current_samples LEFT JOIN fits USING (station)
WHERE layer = 'det.temp' AND run_date >= DATE '2025-01-12'
