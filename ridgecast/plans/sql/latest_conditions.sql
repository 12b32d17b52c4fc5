-- uses: cleaned_rows
WITH named AS (
    SELECT *, obs_time = max(obs_time) OVER (PARTITION BY name) AS latest
    FROM cleaned_rows JOIN station_meta USING (station_number)
)
SELECT name AS station, max(obs_time) AS last_time, max(temp_max) FILTER (latest) AS tmax,
    first(temp ORDER BY ingest_seq) FILTER (latest) AS tpres, min(temp_min) FILTER (latest) AS tmin,
    sum(hourly_precip) FILTER (latest) AS hn24swe, first(snowpack ORDER BY ingest_seq) FILTER (latest) AS hs,
    hs - first(snowpack ORDER BY ingest_seq) AS hsdelta
FROM named
GROUP BY name
