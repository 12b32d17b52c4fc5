-- uses: station_series
SELECT station_number,
    ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][floor((wind_dir % 360 + 22.5) / 45)::int + 1] AS sector,
    CASE WHEN wind_speed <= 3.6 THEN 'C' WHEN wind_speed <= 25.2 THEN 'L' WHEN wind_speed <= 39.6 THEN 'M'
        WHEN wind_speed <= 61.2 THEN 'S' ELSE 'X' END AS wind_class,
    count(*) AS readings, avg(wind_speed) AS mean_speed,
    count(*) / sum(count(*)) OVER (PARTITION BY station_number) AS share
FROM station_series
WHERE has_wind AND wind_dir IS NOT NULL AND wind_speed IS NOT NULL
GROUP BY station_number, sector, wind_class
