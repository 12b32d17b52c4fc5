-- One cleaned row per station number and time.
-- uses: observation_clean
SELECT * FROM observation_clean WHERE station_number IS NOT NULL
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY station_number, obs_time)
