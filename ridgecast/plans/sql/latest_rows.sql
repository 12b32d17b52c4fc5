-- uses: observation_clean
SELECT ingest_seq, name, station_number, obs_time, temp_max, temp, temp_min, wind_speed, wind_max, wind_dir,
    wind_dir_sd, snowpack, new_snow, hourly_precip, new_precip
FROM observation_clean
WHERE name IS NOT NULL
QUALIFY obs_time = max(obs_time) OVER (PARTITION BY name)
