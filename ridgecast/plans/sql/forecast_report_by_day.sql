-- uses: fetch_samples
WITH dated AS (
    SELECT station, replace(layer, '.', '_') AS name, value, regexp_matches(layer, '^ens\.(precip|rain|snow)') AS ahead,
        valid_time::date - ahead::int AS day
    FROM fetch_samples
    WHERE value IS NOT NULL AND (NOT ahead OR valid_time::time = TIME '00:00')
), days AS (
    SELECT station, day, name, min(value) AS low, max(value) AS high, count(*) AS n, histogram(value) AS votes,
        sum(value::decimal(38, 9))::varchar::double AS total
    FROM dated
    GROUP BY station, day, name
), figures AS (
    SELECT station, day, name || unnest(['', '_min', '_max', '_total', '_mean']) AS measure,
        round_even(unnest([high, low, high, total, total / n]), 0) + 0.0 AS figure,
        list_sort([vote.key FOR vote IN map_entries(votes) IF vote.value = list_max(map_values(votes))]) AS modes
    FROM days
), grid AS (
    SELECT station, DATE '2025-01-20' + lead::int AS day FROM station_list_load, range(16) AS leads(lead) WHERE usable
), surface AS (
    PIVOT figures
    ON measure IN (det_temp_min, det_temp_max, det_pressure_mean, det_humidity_mean, det_rain_total, det_snow_total)
    USING max(figure) GROUP BY station, day
), wind AS (
    PIVOT figures ON measure IN (det_wind_dir, det_wind_speed) USING max(modes) GROUP BY station, day
), ensemble AS (
    PIVOT figures
    ON measure IN (
        ens_temp_mean_min, ens_temp_mean_max, ens_temp_p25_min, ens_temp_p25_max, ens_temp_p75_min, ens_temp_p75_max,
        ens_chill_mean_min, ens_chill_mean_max, ens_precip_ge1,
        ens_rain_ge1, ens_rain_ge10, ens_rain_ge25, ens_rain_mean, ens_rain_p25, ens_rain_p75,
        ens_snow_ge1, ens_snow_ge10, ens_snow_ge25, ens_snow_mean, ens_snow_p25, ens_snow_p75
    )
    USING max(figure) GROUP BY station, day
)
SELECT *
FROM grid
LEFT JOIN surface USING (station, day) LEFT JOIN wind USING (station, day) LEFT JOIN ensemble USING (station, day)
