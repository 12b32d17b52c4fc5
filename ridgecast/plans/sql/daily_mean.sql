-- uses: filled_figures
SELECT * EXCLUDE (value_text, daily_rule) FROM filled_figures WHERE daily_rule = 'mean'
