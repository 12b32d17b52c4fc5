-- uses: newest_run_samples AS samples, daily_figures, report_lines
SELECT station, position, run_date, named AS measure, COLUMNS('^day_') FROM report_lines
