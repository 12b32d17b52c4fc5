-- uses: planned_requests, counted_attempts
SELECT station, layer, valid_time, (3 - count(attempt))::int AS attempts_left,
    sum(count(attempt)) OVER (PARTITION BY station, layer) > 0 AS series_started
FROM planned_requests LEFT JOIN counted_attempts USING (run_date, station, layer, valid_time)
WHERE run_date = DATE '2025-01-21'
GROUP BY station, layer, valid_time
QUALIFY count(attempt) < 3 AND bool_or(ok) IS NOT TRUE
