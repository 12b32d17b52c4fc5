-- uses: planned_requests
SELECT station, layer, valid_time, valid_time::date - (daily_rule = 'snapshot')::int AS day
FROM planned_requests JOIN model_layers USING (layer)
WHERE run_date = DATE '2025-01-20' AND day BETWEEN run_date AND run_date + 15
    AND (daily_rule IN ('min_max', 'mean', 'total', 'snow_depth', 'wind_direction', 'wind_class')
        OR daily_rule = 'snapshot' AND valid_time::time = TIME '00:00')
