-- uses: planned_requests, counted_attempts
WITH requests AS (
    SELECT run_date, station, layer, count(attempt) AS made, bool_or(ok) IS TRUE AS answered
    FROM planned_requests LEFT JOIN counted_attempts USING (run_date, station, layer, valid_time)
    GROUP BY run_date, station, layer, valid_time
)
SELECT run_date, station, layer, count(*) FILTER (answered) AS done,
    count(*) FILTER (NOT answered AND made = 3) AS failed,
    count(*) - done - failed AS waiting,
    CASE WHEN failed > 0 THEN 'failed' WHEN waiting = 0 THEN 'complete' ELSE 'open' END AS state
FROM requests
GROUP BY run_date, station, layer
HAVING sum(made) > 0
