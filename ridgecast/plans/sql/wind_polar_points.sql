-- uses: observation_clean
SELECT ingest_seq, name, obs_time, radians(wind_dir) AS theta, wind_speed FROM observation_clean WHERE has_wind
