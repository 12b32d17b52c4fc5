-- uses: current_samples
WITH steps AS (
    SELECT *, value::decimal(38, 9) - max(value::decimal(38, 9)) OVER (
        PARTITION BY run_date, station ORDER BY valid_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS change
    FROM current_samples
    WHERE layer = 'det.precip_accum'
)
SELECT run_date, station, valid_time::date AS day, sum(greatest(change, 0))::double AS amount, count(*) AS steps,
    count(*) FILTER (change < 0) AS dips
FROM steps
WHERE change IS NOT NULL
GROUP BY ALL
