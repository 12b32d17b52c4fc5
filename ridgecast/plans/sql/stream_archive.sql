-- uses: observation_scan
SELECT observation_scan.* EXCLUDE (file_path, row_no), file_path AS source_file
FROM observation_scan JOIN observation_files USING (file_path)
QUALIFY row_number() OVER (PARTITION BY station_number, date_text, time_text
    ORDER BY modified_at, file_path, row_no) = 1
