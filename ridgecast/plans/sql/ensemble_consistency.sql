-- uses: current_samples
SELECT run_date, station, valid_time, low.layer AS low_layer, high.layer AS high_layer,
    low.value AS low_value, high.value AS high_value
FROM current_samples AS low JOIN current_samples AS high USING (run_date, station, valid_time)
JOIN (VALUES
    ('ens.temp.p25', 'ens.temp.p75'), ('ens.rain.p25', 'ens.rain.p75'), ('ens.snow.p25', 'ens.snow.p75'),
    ('ens.rain.ge25', 'ens.rain.ge10'), ('ens.rain.ge10', 'ens.rain.ge1'), ('ens.rain.ge1', 'ens.precip.ge1'),
    ('ens.snow.ge25', 'ens.snow.ge10'), ('ens.snow.ge10', 'ens.snow.ge1'), ('ens.snow.ge1', 'ens.precip.ge1')
) AS pairs(lesser, greater) ON low.layer = lesser AND high.layer = greater
WHERE low.value > high.value
