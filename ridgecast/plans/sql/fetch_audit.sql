SELECT run_date, station, layer, count(*) AS attempts, count(*) FILTER (status = 200) AS ok, attempts - ok AS failed,
    count(*) FILTER (status IS NULL) AS no_reply, count(DISTINCT valid_time) AS requests,
    requests - count(DISTINCT valid_time) FILTER (status = 200) AS unanswered,
    sum(seconds) AS seconds, min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM point_responses
GROUP BY run_date, station, layer
