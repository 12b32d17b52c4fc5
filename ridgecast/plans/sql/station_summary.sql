-- uses: sent_observations AS raw_rows, summary_sheet
SELECT * FROM summary_sheet
