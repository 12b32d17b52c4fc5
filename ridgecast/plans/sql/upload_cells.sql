-- One row per data line and observation column.
-- uses: upload_lines, upload_columns
SELECT file_path, row_no, name, is_number,
    nullif(nullif(nullif(cells[list_position(header, heading)], ''), 'NA'), 'NaN') AS cell,
    if(NOT is_number OR regexp_full_match(cell, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *'), cell, NULL) AS readable
FROM upload_lines, upload_columns
WHERE row_no > 0
