-- uses: station_series, station_links
WITH used AS (
    SELECT station_number, name, obs_time, temp,
        lead(obs_time) OVER (PARTITION BY station_number ORDER BY obs_time) AS next_time
    FROM station_series
    WHERE temp IS NOT NULL
), measured AS (
    FROM used WHERE minute(obs_time) = 0
), donors AS (
    SELECT own.station_number, other.station_number AS donor, round(corr(own.temp, other.temp), 6) AS correlation,
        count(*) AS pairs, regr_slope(own.temp, other.temp) AS slope, regr_intercept(own.temp, other.temp) AS intercept
    FROM measured AS own
    JOIN station_links ON station = own.name AND neighbour <> station
    JOIN measured AS other ON other.name = neighbour AND other.obs_time = own.obs_time
    GROUP BY ALL
    HAVING pairs >= 48 AND min(own.temp) < max(own.temp) AND min(other.temp) < max(other.temp) AND correlation >= 0.7
)
SELECT outage.station_number, given.obs_time AS hour_time, intercept + slope * given.temp AS temp,
    donor, correlation, pairs
FROM used AS outage
JOIN donors USING (station_number)
JOIN measured AS given
    ON given.station_number = donor AND given.obs_time > outage.obs_time AND given.obs_time < outage.next_time
WHERE outage.next_time - outage.obs_time > INTERVAL 6 HOUR
QUALIFY row_number() OVER (PARTITION BY outage.station_number, hour_time ORDER BY correlation DESC, donor) = 1
