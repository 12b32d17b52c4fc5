-- uses: daily_forecast
WITH filled AS (SELECT * EXCLUDE (value_text) FROM daily_forecast WHERE value_num IS NOT NULL)
SELECT own.*, earlier.run_date AS previous_run, earlier.value_num AS previous_value,
    own.value_num - earlier.value_num AS change
FROM filled AS own ASOF JOIN filled AS earlier
    ON own.station = earlier.station AND own.layer = earlier.layer AND own.stat = earlier.stat
    AND own.day = earlier.day AND own.run_date > earlier.run_date
