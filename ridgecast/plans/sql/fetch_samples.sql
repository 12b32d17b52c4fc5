-- uses: planned_requests, counted_attempts
WITH last_attempts AS (
    SELECT * FROM counted_attempts WHERE ok OR attempt = 3
    QUALIFY attempt = min(attempt) OVER (PARTITION BY run_date, station, layer, valid_time)
)
SELECT station, layer, valid_time, coalesce(attempt, 3)::int AS attempts, status, ok IS TRUE AS ok,
    bool_and(ok IS TRUE) OVER (PARTITION BY station, layer) AS series_ok, if(series_ok, value, NULL) AS value
FROM planned_requests LEFT JOIN last_attempts USING (run_date, station, layer, valid_time)
WHERE run_date = DATE '2025-01-20'
