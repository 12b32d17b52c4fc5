-- uses: merged_rows AS raw_rows, summary_sheet
SELECT * FROM summary_sheet
