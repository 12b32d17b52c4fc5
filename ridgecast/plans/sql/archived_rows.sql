-- The first row of each key of an earlier step named raw_rows, with NaN made null.
SELECT ingest_seq, station_number, station_name, date_text, time_text,
    nullif(COLUMNS('temp|wind|snow|precip|point|humidity|pressure')::varchar, 'nan')::double, road_status
FROM raw_rows
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY station_number, date_text, time_text)
