-- The last value stored for each request, if it is a finite number.
SELECT run_date, station, layer, valid_time, value
FROM forecast_samples
QUALIFY row_number() OVER (PARTITION BY run_date, station, layer, valid_time ORDER BY sample_id DESC) = 1
    AND isfinite(value)
