WITH marked AS (
    SELECT station_id, record_time,
        record_time - lag(record_time) OVER (PARTITION BY station_id ORDER BY record_time) > INTERVAL 20 MINUTE AS opens
    FROM telemetry_records
    WHERE record_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY record_time) AS spell FROM marked
)
SELECT station_id, min(record_time) AS start_time, max(record_time) AS end_time, count(*) AS records
FROM numbered
GROUP BY station_id, spell
