SELECT station_id, sensor, record_time, record_id, agency_id, nullif(value::varchar, 'nan')::double AS value
FROM telemetry_records JOIN (SELECT DISTINCT * FROM telemetry_stations) USING (station_id)
WHERE record_time >= TIMESTAMP '2025-01-19 22:00' AND record_time < TIMESTAMP '2025-01-20 00:00'
QUALIFY record_id = max(record_id) OVER (PARTITION BY station_id, sensor, record_time)
