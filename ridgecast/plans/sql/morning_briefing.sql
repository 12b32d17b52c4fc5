-- uses: daily_forecast, station_summary_24h
WITH today AS (
    SELECT * FROM daily_forecast WHERE day = DATE '2025-01-19'
    QUALIFY run_date = max(run_date) OVER (PARTITION BY station)
), outlook AS (
    SELECT station, run_date,
        max(value_num) FILTER (layer = 'det.temp' AND stat = 'min') AS low,
        max(value_num) FILTER (layer = 'det.temp' AND stat = 'max') AS high,
        max(value_num) FILTER (layer = 'det.rain' AND stat = 'total') AS rain,
        max(value_num) FILTER (layer = 'ens.snow.mean' AND stat = 'snapshot') AS snow,
        max(value_text) FILTER (layer = 'det.wind_dir') AS wind_label,
        max(value_text) FILTER (layer = 'det.wind_speed') AS wind_class
    FROM today
    GROUP BY ALL
)
SELECT * FROM (SELECT station, last_time, tpres, hs, hn24swe FROM station_summary_24h) FULL JOIN outlook USING (station)
