-- uses: station_series
WITH wet AS (
    SELECT *, obs_time - lag(obs_time) OVER (PARTITION BY station_number ORDER BY obs_time) > INTERVAL 6 HOUR AS opens
    FROM station_series
    WHERE hourly_precip > 0
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_number ORDER BY obs_time) AS storm FROM wet
), storms AS (
    SELECT station_number, min(obs_time) AS start_time, max(obs_time) AS end_time, count(*) AS wet_readings,
        sum(hourly_precip) AS precip
    FROM numbered
    GROUP BY station_number, storm
)
SELECT storms.*, max(wind_max) AS gust,
    if(count(snowpack) > 1, arg_max(snowpack, obs_time) - arg_min(snowpack, obs_time), NULL) AS snowpack_gain
FROM storms JOIN station_series USING (station_number)
WHERE obs_time BETWEEN start_time AND end_time
GROUP BY ALL
