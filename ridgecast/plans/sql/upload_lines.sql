-- The cells of every line of the uploads, beside those of its file's header, which is line 0.
WITH lines AS (
    SELECT file_path, modified_at, row_number() OVER (PARTITION BY file_path ORDER BY place) - 1 AS row_no,
        [
            if(cell[1] = '"', replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"'), cell)
            FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)
        ] AS cells
    FROM observation_files,
        unnest(regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n')) WITH ORDINALITY AS cut(line, place)
    WHERE regexp_full_match(file_path, '[^/]*\.csv') AND line <> ''
)
SELECT *, first_value(cells) OVER (PARTITION BY file_path ORDER BY row_no) AS header FROM lines
