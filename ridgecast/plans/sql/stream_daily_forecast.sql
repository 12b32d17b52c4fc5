-- uses: daily_forecast
SELECT station, layer, stat, day, run_date, value_num, value_text
FROM daily_forecast
QUALIFY run_date = max(run_date) OVER (PARTITION BY station)
