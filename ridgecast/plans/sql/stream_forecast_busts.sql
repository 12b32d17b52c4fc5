-- uses: current_samples, observed_temperature
SELECT run_date, station, valid_time, value AS forecast, observed, round(value - observed, 6) AS error
FROM current_samples JOIN observed_temperature USING (station, valid_time)
WHERE layer = 'det.temp' AND valid_time >= run_date AND abs(error) > 5
