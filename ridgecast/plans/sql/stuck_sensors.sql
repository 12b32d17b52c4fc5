-- uses: series_readings
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_number, reading ORDER BY obs_time)
        - row_number() OVER (PARTITION BY station_number, reading, value ORDER BY obs_time) AS spell
    FROM series_readings
    WHERE reading IN ('temp', 'wind_speed')
)
SELECT station_number, reading, min(obs_time) AS start_time, max(obs_time) AS end_time, value, count(*) AS readings
FROM numbered
GROUP BY station_number, reading, value, spell
HAVING readings >= 4 AND end_time - start_time >= INTERVAL 6 HOUR
