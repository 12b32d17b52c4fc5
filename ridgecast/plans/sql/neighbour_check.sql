-- uses: station_series, station_links
SELECT own.station_number, own.obs_time, own.temp, count(other.temp) AS neighbours,
    median(other.temp) AS neighbour_temp,
    round(own.temp - neighbour_temp, 6) AS deviation
FROM station_series AS own
JOIN station_links ON own.name = station AND station <> neighbour
JOIN station_series AS other ON other.name = neighbour AND other.obs_time = own.obs_time
GROUP BY own.station_number, own.obs_time, own.temp
HAVING neighbours >= 2 AND abs(deviation) > 10
