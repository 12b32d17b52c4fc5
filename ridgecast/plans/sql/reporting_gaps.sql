-- uses: station_series
WITH intervals AS (
    SELECT station_number, lag(obs_time) OVER (PARTITION BY station_number ORDER BY obs_time) AS gap_start,
        obs_time AS gap_end, date_diff('minute', gap_start, gap_end) AS gap_minutes
    FROM station_series
), usual AS (
    SELECT station_number, gap_minutes AS usual_minutes
    FROM intervals
    WHERE gap_minutes IS NOT NULL
    GROUP BY station_number, gap_minutes
    QUALIFY row_number() OVER (PARTITION BY station_number ORDER BY count(*) DESC, gap_minutes) = 1
)
SELECT *, ceil(gap_minutes / usual_minutes)::bigint - 1 AS missed
FROM intervals JOIN usual USING (station_number)
WHERE gap_minutes > 2 * usual_minutes
