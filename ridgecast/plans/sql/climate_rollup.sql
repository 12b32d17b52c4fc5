-- uses: station_series
WITH dated AS (SELECT *, obs_time::date AS day, date_trunc('month', obs_time)::date AS month FROM station_series)
SELECT ['station_month', 'station', 'month', 'network'][grouping(station_number, month) + 1] AS level,
    station_number, month, count(*) AS readings, count(DISTINCT (station_number, day)) AS station_days,
    count(DISTINCT (station_number, day)) FILTER (temp_min < 0) AS frost_days, max(temp_max) AS tmax,
    min(temp_min) AS tmin, max(wind_max) AS gust, sum(hourly_precip) AS precip, avg(temp) AS temp_mean
FROM dated
GROUP BY CUBE (station_number, month)
HAVING readings > 0
