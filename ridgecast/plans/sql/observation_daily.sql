-- uses: station_series
SELECT station_number, obs_time::date AS day, count(*) AS readings, max(temp_max) AS tmax, min(temp_min) AS tmin,
    avg(temp) AS temp_mean, sum(hourly_precip) AS precip, avg(wind_speed) AS wind_mean, max(wind_max) AS gust,
    arg_max(snowpack, obs_time) AS snowpack
FROM station_series
GROUP BY ALL
