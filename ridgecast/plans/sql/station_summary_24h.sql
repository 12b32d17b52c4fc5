-- uses: observation_clean
WITH recent AS (
    SELECT * FROM observation_clean WHERE name IS NOT NULL
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY name, obs_time)
        AND obs_time > max(obs_time) OVER (PARTITION BY name) - INTERVAL 24 HOUR
)
SELECT name AS station, max(obs_time) AS last_time, count(*) AS readings, max(temp_max) AS tmax,
    last(temp ORDER BY obs_time) AS tpres, min(temp_min) AS tmin, sum(hourly_precip) AS hn24swe,
    last(snowpack ORDER BY obs_time) AS hs,
    if(count(snowpack) > 1, arg_max(snowpack, obs_time) - arg_min(snowpack, obs_time), NULL) AS hsdelta
FROM recent
GROUP BY name
