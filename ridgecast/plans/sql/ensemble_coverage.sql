-- uses: current_samples, observed_temperature
SELECT station, (valid_time::date - run_date)::int AS lead_day, count(*) FILTER (observed < low.value) AS below,
    count(*) FILTER (observed BETWEEN low.value AND high.value) AS inside,
    count(*) FILTER (observed > high.value) AS above, avg(high.value - low.value) AS mean_width
FROM current_samples AS low
JOIN current_samples AS high USING (run_date, station, valid_time)
JOIN observed_temperature USING (station, valid_time)
WHERE low.layer = 'ens.temp.p25' AND high.layer = 'ens.temp.p75' AND low.value <= high.value
    AND lead_day BETWEEN 0 AND 15
GROUP BY ALL
