-- uses: station_series
WITH measured AS (
    SELECT station_number, obs_time, temp, lead(obs_time) OVER series AS next_time, lead(temp) OVER series AS next_temp
    FROM station_series
    WHERE temp IS NOT NULL
    WINDOW series AS (PARTITION BY station_number ORDER BY obs_time)
)
SELECT station_number, obs_time AS hour_time, temp, false AS interpolated FROM measured WHERE minute(obs_time) = 0
UNION ALL
SELECT station_number, hour_time,
    temp + (next_temp - temp) * epoch(hour_time - obs_time) / epoch(next_time - obs_time), true
FROM measured, unnest(range(date_trunc('hour', obs_time), next_time, INTERVAL 1 HOUR)) AS hours(hour_time)
WHERE next_time - obs_time <= INTERVAL 6 HOUR AND hour_time > obs_time
