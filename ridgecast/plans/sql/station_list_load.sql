WITH last_lines AS (
    SELECT *, coalesce(x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90, false) AS usable
    FROM forecast_stations
    WHERE name <> ''
    QUALIFY line_no = max(line_no) OVER (PARTITION BY name)
)
SELECT name AS station, nullif(x::varchar, 'nan')::double AS x, nullif(y::varchar, 'nan')::double AS y,
    nullif(wind_in, '') AS wind_in, nullif(wind_out, '') AS wind_out, usable,
    if(usable, x - 0.25, NULL) AS min_x, if(usable, y - 0.25, NULL) AS min_y,
    if(usable, x + 0.25, NULL) AS max_x, if(usable, y + 0.25, NULL) AS max_y
FROM last_lines
