-- uses: planned_requests
WITH stored AS (
    SELECT * FROM forecast_samples
    QUALIFY sample_id = max(sample_id) OVER (PARTITION BY run_date, station, layer, valid_time)
)
SELECT run_date, station, layer, count(*) AS expected, count(*) FILTER (isfinite(value)) AS filled,
    count(sample_id) - filled AS blank, expected - count(sample_id) AS missing,
    min(valid_time) FILTER (isfinite(value) IS NOT TRUE) AS first_hole
FROM planned_requests LEFT JOIN stored USING (run_date, station, layer, valid_time)
WHERE run_date IN (SELECT run_date FROM forecast_samples)
GROUP BY run_date, station, layer
