-- uses: station_links
WITH RECURSIVE reached(station, member) AS (
    SELECT station, neighbour FROM station_links
    UNION
    SELECT reached.station, neighbour FROM reached JOIN station_links ON station_links.station = member
)
SELECT station, min(member) AS group_name, count(*) AS group_size,
    (SELECT count(*) - 1 FROM station_links WHERE station_links.station = reached.station) AS links
FROM reached
GROUP BY station
