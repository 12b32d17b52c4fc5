-- uses: station_series
WITH steps AS (
    SELECT station_series.station_number, obs_time::date AS day, precip_gauge_total::decimal(38, 9) AS total,
        total - lag(total) OVER (PARTITION BY station_series.station_number ORDER BY obs_time) AS change
    FROM station_series JOIN observations USING (ingest_seq)
    WHERE isfinite(precip_gauge_total)
), caught AS (
    SELECT station_number, day, sum(if(change < -5, total, change))::double AS gauge_mm,
        count(*) FILTER (change < -5) AS emptyings
    FROM steps
    WHERE change IS NOT NULL
    GROUP BY ALL
), reported AS (
    SELECT station_number, obs_time::date AS day, sum(hourly_precip) AS reported_mm FROM station_series GROUP BY ALL
)
SELECT * FROM caught JOIN reported USING (station_number, day)
