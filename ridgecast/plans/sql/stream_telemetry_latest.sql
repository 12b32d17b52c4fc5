-- uses: telemetry_download
WITH counted AS (
    SELECT * FROM telemetry_download
    WHERE sensor IS NOT NULL AND record_time IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, sensor, record_time ORDER BY request_id DESC, position DESC) = 1
)
SELECT station_id, sensor, record_time, value, lag(record_time) OVER series AS previous_time,
    lag(value) OVER series AS previous_value
FROM counted
WINDOW series AS (PARTITION BY station_id, sensor ORDER BY record_time)
QUALIFY lead(record_time) OVER series IS NULL
