-- Every row of an earlier step named raw_rows, with its time and whether it is the first of its key.
SELECT *, row_number() OVER (PARTITION BY station_number, date_text, time_text ORDER BY ingest_seq) = 1 AS is_first,
    CASE WHEN regexp_full_match(date_text || ' ' || time_text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?')
        THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M') END AS obs_time
FROM raw_rows
