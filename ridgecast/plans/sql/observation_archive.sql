-- uses: merged_rows AS raw_rows, archived_rows
SELECT archived_rows.* EXCLUDE (ingest_seq), source_file FROM archived_rows JOIN merged_rows USING (ingest_seq)
