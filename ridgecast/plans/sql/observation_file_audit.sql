-- uses: upload_cells
WITH counted AS (
    SELECT file_path, header, count(*) - 1 AS data_rows, count(*) FILTER (len(cells) <> len(header)) AS ragged_rows
    FROM upload_lines
    GROUP BY ALL
), drift AS (
    SELECT file_path,
        coalesce(list(name ORDER BY place) FILTER (NOT list_contains(header, heading)), []) AS missing_columns,
        list(heading) AS headings,
        list(list_position(header, heading) ORDER BY place) FILTER (list_contains(header, heading)) AS positions
    FROM counted, upload_columns
    GROUP BY file_path
), unreadable AS (
    SELECT file_path, count(cell) - count(readable) AS cells FROM upload_cells GROUP BY file_path
)
SELECT file_path,
    CASE WHEN NOT regexp_full_match(file_path, '[^/]*\.csv') THEN 'ignored' WHEN header IS NULL THEN 'empty'
        WHEN list_has_any(missing_columns, ['station_number', 'date_text', 'time_text']) THEN 'no_key'
        ELSE 'ok' END AS state,
    missing_columns, [heading FOR heading IN header IF NOT list_contains(headings, heading)] AS extra_columns,
    if(header IS NULL, NULL, positions IS DISTINCT FROM list_sort(positions)) AS reordered, data_rows, ragged_rows,
    if(header IS NULL, NULL, coalesce(cells, 0)) AS bad_numbers
FROM observation_files
LEFT JOIN counted USING (file_path) LEFT JOIN drift USING (file_path) LEFT JOIN unreadable USING (file_path)
