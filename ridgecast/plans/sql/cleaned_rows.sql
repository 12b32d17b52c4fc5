-- uses: classified_rows
SELECT ingest_seq, station_number, station_name, date_text, time_text,
    if(isfinite(COLUMNS('^temp')) AND COLUMNS('^temp') >= -30, COLUMNS('^temp'), NULL),
    if(isfinite(wind_speed) AND wind_speed >= 0, wind_speed, NULL) AS wind_speed,
    if(wind_max BETWEEN 0 AND 150, wind_max, NULL) AS wind_max,
    if(isfinite(COLUMNS('^wind_dir|snow')) AND COLUMNS('^wind_dir|snow') >= 0, COLUMNS('^wind_dir|snow'), NULL),
    if(isfinite(hourly_precip), greatest(hourly_precip, 0), NULL) AS hourly_precip,
    if(isfinite(new_precip) AND new_precip >= 0, new_precip, NULL) AS new_precip,
    obs_time, strftime(obs_time, '%H%M') AS hhmm
FROM classified_rows
WHERE is_first AND obs_time IS NOT NULL
