WITH spelt AS (
    SELECT ingest_seq, min(ingest_seq) OVER (PARTITION BY station_number, date_text, time_text) AS kept_seq,
        station_name, road_status,
        nullif((COLUMNS(* EXCLUDE (
            ingest_seq, received_at, station_number, station_name, date_text, time_text, road_status
        )) + 0.0)::varchar, 'nan')
    FROM observations
), cells AS (
    FROM spelt UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (ingest_seq, kept_seq))))
), compared AS (
    SELECT own.kept_seq, own.ingest_seq, own.name, own.value IS DISTINCT FROM kept.value AS differs
    FROM cells AS own JOIN cells AS kept ON kept.ingest_seq = own.kept_seq AND kept.name = own.name
)
SELECT kept_seq, station_number, date_text, time_text, count(DISTINCT compared.ingest_seq) AS copies,
    count(DISTINCT compared.ingest_seq) FILTER (differs) AS conflicting,
    list_sort(list(DISTINCT name) FILTER (differs)) AS differing_columns
FROM compared JOIN observations ON observations.ingest_seq = kept_seq
GROUP BY ALL
HAVING conflicting > 0
