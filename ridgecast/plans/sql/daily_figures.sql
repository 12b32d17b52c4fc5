-- The daily rules. An earlier step named samples supplies the values, the snapshot clock and who is reported.
-- uses: measures, station_list_load
WITH dated AS (
    SELECT run_date, station, layer, value, valid_time::date - (daily_rule = 'snapshot')::int AS day,
        CASE daily_rule
            WHEN 'wind_direction' THEN coalesce(if(trunc((value + 45) / 180) % 2 = 0, wind_in, wind_out), '~')
            WHEN 'wind_class' THEN CASE WHEN value <= 1 THEN 'C' WHEN value <= 7 THEN 'L' WHEN value <= 11 THEN 'M'
                WHEN value <= 17 THEN 'S' ELSE 'X' END
        END AS label
    FROM samples JOIN model_layers USING (layer) LEFT JOIN station_list_load USING (station)
    WHERE value IS NOT NULL AND (daily_rule <> 'snapshot' OR valid_time::time = clock)
), days AS (
    SELECT run_date, station, layer, day, min(value) AS low, max(value) AS high, count(*) AS n,
        sum(value::decimal(38, 9))::varchar::double AS total, histogram(label) AS votes
    FROM dated
    GROUP BY run_date, station, layer, day
), grid AS (
    SELECT run_date, station, measures.*, run_date + lead::int AS day
    FROM (SELECT DISTINCT run_date, station FROM samples), measures, range(16) AS leads(lead)
)
SELECT grid.*,
    round_even(CASE stat WHEN 'min' THEN low WHEN 'max' THEN high WHEN 'snapshot' THEN high WHEN 'mean' THEN total / n
        WHEN 'total' THEN total WHEN '5%' THEN total / 50 WHEN '10%' THEN total / 100 END, 0) + 0.0 AS value_num,
    array_to_string(
        list_sort([vote.key FOR vote IN map_entries(votes) IF vote.value = list_max(map_values(votes))]), ','
    ) AS value_text,
    coalesce(printf('%.1f', value_num), value_text) AS cell
FROM grid LEFT JOIN days USING (run_date, station, layer, day)
