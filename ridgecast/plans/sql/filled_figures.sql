-- The daily figures that have a value, with the rule that gave them.
-- uses: daily_forecast
SELECT daily_forecast.*, daily_rule
FROM daily_forecast JOIN model_layers USING (layer)
WHERE value_num IS NOT NULL OR value_text IS NOT NULL
