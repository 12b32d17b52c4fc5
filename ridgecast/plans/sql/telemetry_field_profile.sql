-- uses: telemetry_bodies
WITH members AS (
    SELECT agency_id, request_id, station_id, unnest(json_keys(record)) AS field,
        lower(unnest(json_type(record, '$.*'))) AS kind
    FROM telemetry_bodies, unnest(records) AS found(record)
)
SELECT agency_id, field,
    CASE WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' WHEN kind = 'varchar' THEN 'string' ELSE kind END
        AS json_type,
    count(*) AS records, count(DISTINCT request_id) AS pulls, count(DISTINCT station_id) AS stations
FROM members
GROUP BY ALL
