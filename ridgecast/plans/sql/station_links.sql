-- Every ordered pair of usable stations that lie inside each other's box, a station with itself included.
-- uses: station_list_load
SELECT own.station, other.station AS neighbour
FROM station_list_load AS own, station_list_load AS other
WHERE own.usable AND other.usable AND round(abs(own.x - other.x), 6) <= 0.25 AND round(abs(own.y - other.y), 6) <= 0.25
