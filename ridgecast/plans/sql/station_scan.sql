SELECT nullif(name, '') AS name, x, y, nullif(wind_in, '') AS wind_in, nullif(wind_out, '') AS wind_out,
    CASE WHEN coalesce(name, '') = '' THEN 'no_name'
        WHEN line_no < max(line_no) OVER (PARTITION BY name) THEN 'superseded'
        WHEN (x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90) IS NOT TRUE THEN 'bad_coordinates' END AS reason
FROM forecast_stations
