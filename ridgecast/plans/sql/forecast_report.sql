-- uses: fetched_run_samples AS samples, daily_figures, report_lines
SELECT station, position, described AS measure, COLUMNS('^day_') FROM report_lines
