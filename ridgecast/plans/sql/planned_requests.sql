-- The requests of every run that has a listing.
-- uses: station_list_load, layer_extents
WITH newest AS (
    SELECT * FROM layer_extents QUALIFY doc_id = max(doc_id) OVER (PARTITION BY run_date)
), times AS (
    SELECT run_date, layer, start_time + to_minutes(unnest(range(steps)) * step_minutes) AS valid_time
    FROM newest SEMI JOIN model_layers USING (layer)
)
SELECT run_date, station, layer, valid_time FROM station_list_load, times WHERE usable
