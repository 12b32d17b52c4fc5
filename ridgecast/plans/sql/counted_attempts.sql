-- The first three attempts of each request.
-- uses: extract_values
SELECT found.*, status, outcome NOT IN ('failed', 'undecodable') AS ok,
    row_number() OVER (
        PARTITION BY found.run_date, found.station, found.layer, found.valid_time ORDER BY response_id
    ) AS attempt
FROM extract_values AS found JOIN point_responses USING (response_id)
QUALIFY attempt <= 3
