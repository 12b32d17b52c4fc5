-- uses: telemetry_download
SELECT telemetry_download.*
FROM telemetry_download JOIN telemetry_responses USING (request_id)
WHERE start_time = TIMESTAMP '2025-01-20 15:00' AND end_time = TIMESTAMP '2025-01-20 17:00'
