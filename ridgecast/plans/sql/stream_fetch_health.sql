SELECT layer, time_bucket(INTERVAL 10 MINUTE, sent_at) AS window_start, count(*) AS attempts,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failed, count(*) FILTER (status = 429) AS throttled,
    failed / attempts AS failure_rate, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM point_responses
GROUP BY layer, window_start
