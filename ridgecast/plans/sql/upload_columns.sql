-- The observation columns in table order, with their CSV headers.
SELECT place, name, 'X.' || wording || '.' AS heading, place BETWEEN 5 AND 27 AS is_number
FROM (VALUES
    (1, 'station_number', 'Station.Number'), (2, 'station_name', 'Station.Name'), (3, 'date_text', 'Date'),
    (4, 'time_text', 'Time'), (5, 'temp_max', 'Max.Air.Temp'), (6, 'temp', 'Present.Air.Temp'),
    (7, 'temp_min', 'Min.Air.Temp'), (8, 'wind_speed', 'Wind.Speed'), (9, 'wind_max', 'Maximum.Wind.Speed'),
    (10, 'wind_dir', 'Wind.Direction'), (11, 'wind_dir_sd', 'SD.Wind.Direction'), (12, 'snowpack', 'Snowpack.Height'),
    (13, 'new_snow', 'New.Snow'), (14, 'hourly_precip', 'Hourly.Precip'), (15, 'new_precip', 'New.Precip'),
    (16, 'dew_point', 'Dew.Point.Temp'), (17, 'humidity', 'Relative.Humidity'),
    (18, 'precip_detector_ratio', 'Precip.Detector.Ratio'), (19, 'precip_gauge_total', 'Precip.Gauge.Total'),
    (20, 'pressure', 'Atm..Pressure'), (21, 'pavement_temp_1', 'Pavement.Temperature.1'),
    (22, 'pavement_temp_2', 'Pavement.Temperature.2'), (23, 'alt_pavement_temp_1', 'Alternate.Pavement.Temp.1'),
    (24, 'alt_pavement_temp_2', 'Alternate.Pavement.Temp.2'), (25, 'sub_temp', 'Sub.Temperature'),
    (26, 'freezing_point_1', 'Freezing.Point.Temperature.1'), (27, 'freezing_point_2', 'Freezing.Point.Temperature.2'),
    (28, 'road_status', 'Road.Status')
) AS known(place, name, wording)
