-- uses: observation_clean
WITH delivered AS (
    SELECT station_number, count(*) AS n, max(obs_time) AS last_time,
        [count(hourly_precip) > 0, count(snowpack) > 0, count(temp) > 0, count(wind_speed) > 0] AS works
    FROM observation_clean
    WHERE station_number IS NOT NULL
    GROUP BY station_number
), both_sides AS (
    SELECT *, [has_precip, has_snowpack, has_temp, has_wind] AS flags, ['precip', 'snowpack', 'temp', 'wind'] AS sensors
    FROM delivered FULL JOIN station_meta USING (station_number)
)
SELECT station_number, name,
    CASE WHEN name IS NULL THEN 'unknown' WHEN n IS NULL THEN 'silent'
        WHEN last_time < TIMESTAMP '2025-01-18 06:00' THEN 'stale' ELSE 'reporting' END AS state,
    coalesce(n, 0) AS readings, last_time,
    [sensors[i] FOR i IN range(1, 5) IF works[i] IS TRUE AND flags[i] IS NOT TRUE] AS undeclared,
    [sensors[i] FOR i IN range(1, 5) IF flags[i] IS TRUE AND works[i] IS NOT TRUE] AS idle
FROM both_sides
