-- uses: series_readings
SELECT station_number, reading, name, value, obs_time,
    date_diff('minute', obs_time, TIMESTAMP '2025-01-19 06:00') AS age_minutes
FROM series_readings
WHERE age_minutes >= 0
QUALIFY obs_time = max(obs_time) OVER (PARTITION BY station_number, reading)
