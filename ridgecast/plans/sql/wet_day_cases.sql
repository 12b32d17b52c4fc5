-- Each forecast chance of a wet day whose outcome is known.
-- uses: current_samples, observation_clean
WITH amounts AS (
    SELECT name AS station, obs_time, arg_min(hourly_precip, ingest_seq)::decimal(38, 9) AS amount
    FROM observation_clean
    WHERE hourly_precip IS NOT NULL
    GROUP BY ALL
)
SELECT run_date, station, valid_time, value, value / 100 AS chance, (sum(amount) >= 1)::int AS wet
FROM current_samples JOIN amounts USING (station)
WHERE layer = 'ens.precip.ge1' AND value BETWEEN 0 AND 100 AND valid_time::time = TIME '00:00'
    AND obs_time > valid_time - INTERVAL 24 HOUR AND obs_time <= valid_time
GROUP BY ALL
HAVING count(*) >= 20
