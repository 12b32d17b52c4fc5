WITH decoded AS (
    SELECT *, try(decode(body)) AS text,
        [line FOR line IN regexp_split_to_array(text, '\r?\n') IF regexp_matches(line, '^[ \t]*value_0[ \t]*=')]
            AS lines,
        trim(substr(lines[1], strpos(lines[1], '=') + 1), e' \t') AS rest,
        if(regexp_full_match(rest, '''.*''|".*"'), rest[2:-2], rest) AS spelt
    FROM point_responses
)
SELECT response_id, run_date, station, layer, valid_time,
    CASE WHEN status IS DISTINCT FROM 200 OR body IS NULL THEN 'failed'
        WHEN text IS NULL THEN 'undecodable'
        WHEN len(lines) = 0 THEN 'absent'
        WHEN len(lines) > 1 THEN 'ambiguous'
        WHEN regexp_full_match(spelt, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
            AND isfinite(try_cast(spelt AS double)) THEN 'ok'
        ELSE 'bad_number' END AS outcome,
    if(outcome = 'ok', try_cast(spelt AS double), NULL) AS value
FROM decoded
