-- uses: current_samples, observed_temperature
SELECT station, layer, (valid_time::date - run_date)::int AS lead_day, count(*) AS pairs, avg(value - observed) AS bias,
    avg(abs(value - observed)) AS mae, sqrt(avg((value - observed) ** 2)) AS rmse
FROM current_samples JOIN observed_temperature USING (station, valid_time)
WHERE layer IN ('det.temp', 'ens.temp.mean') AND lead_day BETWEEN 0 AND 15
GROUP BY ALL
