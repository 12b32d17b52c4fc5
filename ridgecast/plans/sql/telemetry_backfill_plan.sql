-- A stretch starts at the period's start or at a pull's end, wherever no pull covers that moment.
-- uses: telemetry_bodies
WITH covering AS (
    SELECT * FROM telemetry_bodies WHERE records IS NOT NULL AND start_time < end_time
), moments AS (
    SELECT station_id, TIMESTAMP '2025-01-20 02:00' AS since FROM telemetry_stations
    UNION
    SELECT station_id, end_time FROM covering WHERE end_time > TIMESTAMP '2025-01-20 02:00'
), stretches AS (
    SELECT station_id, since, least(min(start_time) FILTER (start_time > since), TIMESTAMP '2025-01-20 17:00') AS until
    FROM moments LEFT JOIN covering USING (station_id)
    GROUP BY station_id, since
    HAVING bool_or(start_time <= since AND since < end_time) IS NOT TRUE AND since < until
)
SELECT station_id, start_time, least(start_time + INTERVAL 120 MINUTE, until) AS end_time, agency_id
FROM stretches JOIN (SELECT DISTINCT * FROM telemetry_stations) USING (station_id),
    unnest(range(since, until, INTERVAL 120 MINUTE)) AS pieces(start_time)
