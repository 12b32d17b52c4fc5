-- uses: telemetry_download
SELECT station_id, sensor, record_time, value, request_id,
    min(request_id) OVER (PARTITION BY station_id, sensor, record_time) AS first_request_id
FROM telemetry_download
WHERE sensor IS NOT NULL AND record_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, sensor, record_time ORDER BY value IS NULL, request_id DESC, position DESC
) = 1
