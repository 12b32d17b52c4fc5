-- uses: sent_observations AS raw_rows, cleaned_rows
SELECT * FROM cleaned_rows LEFT JOIN station_meta USING (station_number)
