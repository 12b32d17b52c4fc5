-- The series with one row per reading that has a value.
-- uses: station_series
SELECT station_number, name, obs_time, reading, value
FROM station_series UNPIVOT (value FOR reading IN (
    temp_max, temp, temp_min, wind_speed, wind_max, wind_dir, wind_dir_sd, snowpack, new_snow, hourly_precip, new_precip
))
