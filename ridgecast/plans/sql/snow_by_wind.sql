-- uses: current_samples, station_list_load
SELECT run_date, station, coalesce(if(trunc((direction.value + 45) / 180) % 2 = 0, wind_in, wind_out), '~') AS sector,
    CASE WHEN speed.value <= 1 THEN 'C' WHEN speed.value <= 7 THEN 'L' WHEN speed.value <= 11 THEN 'M'
        WHEN speed.value <= 17 THEN 'S' ELSE 'X' END AS wind_class,
    count(*) AS steps, count(*) FILTER (fall.value > 0) AS snowy_steps, sum(fall.value) AS snow
FROM current_samples AS fall
JOIN current_samples AS direction USING (run_date, station, valid_time)
JOIN current_samples AS speed USING (run_date, station, valid_time)
LEFT JOIN station_list_load USING (station)
WHERE fall.layer = 'det.snow' AND direction.layer = 'det.wind_dir' AND speed.layer = 'det.wind_speed'
GROUP BY ALL
