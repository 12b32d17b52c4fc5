WITH readings AS (
    SELECT DISTINCT station_id, sensor, record_time, value
    FROM telemetry_records SEMI JOIN telemetry_stations USING (station_id)
    WHERE sensor IS NOT NULL AND record_time IS NOT NULL AND isfinite(value)
)
SELECT station_id, sensor, time_bucket(INTERVAL 30 MINUTE, record_time) - to_minutes(30 * back) AS window_start,
    window_start + INTERVAL 120 MINUTE AS window_end, count(*) AS readings, min(value) AS value_min,
    max(value) AS value_max, avg(value) AS value_mean
FROM readings, range(4) AS slides(back)
GROUP BY station_id, sensor, window_start
