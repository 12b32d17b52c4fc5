-- An upload cannot hold an empty station number or an infinite reading, so these come back as null.
-- uses: sent_observations AS raw_rows, archived_rows
SELECT nullif(station_number, '') AS station_number, station_name, date_text, time_text,
    try_cast(replace(COLUMNS('temp|wind|snow|precip|point|humidity|pressure')::varchar, 'inf', '') AS double),
    road_status
FROM archived_rows
