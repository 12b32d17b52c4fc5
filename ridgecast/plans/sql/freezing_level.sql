-- uses: observation_clean, station_groups
WITH firsts AS (
    SELECT * FROM observation_clean WHERE name IS NOT NULL
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY name, obs_time)
), points AS (
    SELECT group_name, name, date_trunc('hour', obs_time) AS hour_time,
        try_cast(regexp_extract(name, '\(([0-9]{1,4})m\)\z', 1) AS int) AS height, avg(temp) AS temp
    FROM firsts JOIN station_groups ON station = name
    WHERE firsts.temp IS NOT NULL AND height IS NOT NULL
    GROUP BY ALL
)
SELECT group_name, hour_time, count(*) AS stations, min(height) AS lowest, max(height) AS highest,
    round((regr_slope(temp, height) * 1000)::decimal(38, 9), 6)::double AS gradient,
    round(if(gradient <= -2, -regr_intercept(temp, height) / regr_slope(temp, height), NULL)::decimal(38, 9), 6)::double
        AS freezing_level
FROM points
GROUP BY group_name, hour_time
HAVING highest - lowest >= 300
