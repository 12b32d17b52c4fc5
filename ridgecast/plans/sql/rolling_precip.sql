-- uses: station_series
SELECT station_number, obs_time, (sum(hourly_precip::decimal(38, 9)) OVER one_day)::double AS precip_24h,
    (sum(hourly_precip::decimal(38, 9)) OVER three_days)::double AS precip_72h,
    count(hourly_precip) OVER one_day AS readings_24h, snowpack - max(snowpack) OVER day_before AS snowpack_change
FROM station_series
WINDOW one_day AS (PARTITION BY station_number ORDER BY obs_time RANGE INTERVAL '23:59:59' PRECEDING),
    three_days AS (PARTITION BY station_number ORDER BY obs_time RANGE INTERVAL '71:59:59' PRECEDING),
    day_before AS (
        PARTITION BY station_number ORDER BY obs_time
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING
    )
