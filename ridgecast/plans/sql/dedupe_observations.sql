SELECT * FROM observations
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY station_number, date_text, time_text)
