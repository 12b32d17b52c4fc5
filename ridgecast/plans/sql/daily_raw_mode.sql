-- uses: current_samples
WITH modes AS (
    SELECT run_date, station, layer, valid_time::date AS day, value
    FROM current_samples
    WHERE layer IN ('det.wind_dir', 'det.wind_speed') AND day BETWEEN run_date AND run_date + 15
    GROUP BY run_date, station, layer, day, value
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY run_date, station, layer, day)
)
SELECT run_date, station, layer, 'mode' AS stat, day, string_agg(value::varchar, ',' ORDER BY value) AS value_text
FROM modes
GROUP BY run_date, station, layer, day
