-- The observations followed by the folder's rows, numbered in that order.
-- uses: observation_scan
SELECT row_number() OVER (ORDER BY file_path NULLS FIRST, row_no) AS ingest_seq, * EXCLUDE (file_path, row_no),
    file_path AS source_file
FROM (
    SELECT * EXCLUDE (ingest_seq, received_at), ingest_seq AS row_no FROM observations
    UNION ALL BY NAME FROM observation_scan
)
