-- uses: forecast_report_by_day
SELECT station, day, det_temp_min AS temp_min, det_temp_max AS temp_max FROM forecast_report_by_day
