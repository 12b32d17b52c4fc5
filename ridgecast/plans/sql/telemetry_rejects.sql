-- uses: telemetry_bodies
WITH rejected AS (
    SELECT *, [
        if(status <> 200 AND json_type(document, name) = 'VARCHAR', json_extract_string(document, name), NULL)
        FOR name IN ['error', 'message', 'path', 'timestamp']
    ] AS details
    FROM telemetry_bodies
    WHERE coalesce(len(records), 0) = 0
)
SELECT request_id, station_id, end_time, status,
    CASE WHEN status IS NULL THEN 'no_reply' WHEN status <> 200 THEN 'refused' WHEN records IS NULL THEN 'bad_body'
        ELSE 'empty' END AS reason,
    details[1] AS error, details[2] AS message, details[3] AS path,
    make_timestamp(epoch_us(try_cast(details[4] AS timestamptz))) AS error_time
FROM rejected
