-- The first cleaned temperature per station name and time.
-- uses: observation_clean
SELECT name AS station, obs_time AS valid_time, arg_min(temp, ingest_seq) AS observed
FROM observation_clean
WHERE temp IS NOT NULL
GROUP BY ALL
