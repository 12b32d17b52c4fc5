-- The fetched values, and a row without a value for each usable station.
-- uses: fetch_samples
SELECT DATE '2025-01-20' AS run_date, station, layer, valid_time, value, TIME '00:00' AS clock
FROM (FROM fetch_samples UNION ALL BY NAME SELECT station FROM station_list_load WHERE usable)
