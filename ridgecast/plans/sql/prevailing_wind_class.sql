-- uses: filled_figures
SELECT * EXCLUDE (value_num, daily_rule) FROM filled_figures WHERE daily_rule = 'wind_class'
