-- uses: current_samples
WITH totals AS (
    SELECT run_date, station, own.valid_time AS peak_end, sum(other.value::decimal(38, 9)) AS total
    FROM current_samples AS own JOIN current_samples AS other USING (run_date, station, layer)
    WHERE layer = 'det.snow'
        AND other.valid_time > own.valid_time - INTERVAL 24 HOUR AND other.valid_time <= own.valid_time
    GROUP BY ALL
), peaks AS (
    SELECT * FROM totals WHERE total > 0
    QUALIFY row_number() OVER (PARTITION BY run_date, station ORDER BY total DESC, peak_end) = 1
)
SELECT run_date, (row_number() OVER (PARTITION BY run_date ORDER BY total DESC, station))::int AS place, station,
    total::double AS peak_snow, peak_end, peak_snow / 50 AS depth_5, peak_snow / 100 AS depth_10
FROM peaks
QUALIFY place <= 10
