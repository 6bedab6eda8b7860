WITH RECURSIVE hops AS (FROM station_pairs WHERE distance_km <= 1),
reachable (station_id, other) AS (
    SELECT station_id, station_id FROM stations
    UNION SELECT station_id, to_id FROM reachable JOIN hops ON from_id = other
)
SELECT station_id, site_id, count(*) OVER site AS n_stations, count(DISTINCT source) OVER site AS n_sources
FROM (SELECT station_id, min(other) AS site_id FROM reachable GROUP BY ALL) JOIN stations USING (station_id)
WINDOW site AS (PARTITION BY site_id)
