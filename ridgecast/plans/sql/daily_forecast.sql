-- uses: stored_run_samples AS samples, daily_figures
SELECT run_date, station, layer, stat, day, value_num, value_text FROM daily_figures
