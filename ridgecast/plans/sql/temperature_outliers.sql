-- uses: station_series
WITH RECURSIVE passes(station_number, obs_time, temp, clip_round, removed) AS (
    SELECT station_number, obs_time, temp, 0, false FROM station_series WHERE temp IS NOT NULL
    UNION ALL
    SELECT station_number, obs_time, temp, clip_round + 1,
        abs(temp - avg(temp) OVER same_day) > 3 * stddev_pop(temp) OVER same_day + 0.000001
    FROM (
        FROM passes
        QUALIFY NOT removed AND (clip_round = 0 OR bool_or(removed) OVER (PARTITION BY station_number, obs_time::date))
    )
    WINDOW same_day AS (PARTITION BY station_number, obs_time::date)
)
SELECT * EXCLUDE (removed) FROM passes WHERE removed
