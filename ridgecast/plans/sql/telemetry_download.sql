-- uses: telemetry_bodies
SELECT request_id, place::int AS position, station_id,
    if(regexp_full_match(record ->> 'time', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d'),
        try_strptime(record ->> 'time', '%Y-%m-%dT%H:%M:%S'), NULL) AS record_time,
    if(json_type(record, 'sensor') = 'VARCHAR', record ->> 'sensor', NULL) AS sensor,
    if(json_type(record, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        try_cast(record ->> 'value' AS double), NULL) AS value
FROM telemetry_bodies, unnest(records) WITH ORDINALITY AS found(record, place)
WHERE station_id IN (SELECT station_id FROM telemetry_stations)
