-- uses: upload_cells
SELECT file_path, row_no, station_number, station_name, date_text, time_text,
    COLUMNS(* EXCLUDE (file_path, row_no, station_number, station_name, date_text, time_text, road_status))::double,
    road_status
FROM (
    PIVOT upload_cells
    ON name IN (
        station_number, station_name, date_text, time_text, temp_max, 'temp', temp_min, wind_speed, wind_max, wind_dir,
        wind_dir_sd, snowpack, new_snow, hourly_precip, new_precip, dew_point, humidity, precip_detector_ratio,
        precip_gauge_total, pressure, pavement_temp_1, pavement_temp_2, alt_pavement_temp_1, alt_pavement_temp_2,
        sub_temp, freezing_point_1, freezing_point_2, road_status
    )
    USING max(readable) GROUP BY file_path, row_no
)
