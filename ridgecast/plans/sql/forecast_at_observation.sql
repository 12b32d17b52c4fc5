-- uses: current_samples, observation_clean
SELECT ingest_seq, name AS station, obs_time, temp, run_date, valid_time, value AS forecast
FROM observation_clean LEFT JOIN (FROM current_samples WHERE layer = 'det.temp') AS samples
    ON samples.station = name AND run_date <= obs_time::date
    AND valid_time <= obs_time AND valid_time > obs_time - INTERVAL 3 HOUR
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY run_date DESC, valid_time DESC) = 1
