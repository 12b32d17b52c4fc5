-- uses: sent_observations AS raw_rows, classified_rows
WITH cells AS (
    SELECT station_number, reading, value,
        CASE WHEN NOT is_first THEN 'repeated' WHEN obs_time IS NULL THEN 'bad_time'
            WHEN isfinite(value) IS NOT TRUE THEN 'missing'
            WHEN value < if(reading LIKE 'temp%', -30, 0) OR reading = 'wind_max' AND value > 150 THEN 'out_of_range'
            ELSE 'kept' END AS fate
    FROM classified_rows UNPIVOT INCLUDE NULLS (value FOR reading IN (
        temp_max, temp, temp_min, wind_speed, wind_max, wind_dir, wind_dir_sd,
        snowpack, new_snow, hourly_precip, new_precip
    ))
)
SELECT station_number, reading, count(*) AS total, count(*) FILTER (fate = 'repeated') AS repeated,
    count(*) FILTER (fate = 'bad_time') AS bad_time, count(*) FILTER (fate = 'missing') AS missing,
    count(*) FILTER (fate = 'out_of_range') AS out_of_range, count(*) FILTER (fate = 'kept') AS kept,
    min(value) FILTER (fate = 'out_of_range') AS lowest_masked,
    max(value) FILTER (fate = 'out_of_range') AS highest_masked
FROM cells
GROUP BY ALL
