WITH votes AS (
    SELECT a.country_id AS air_country_id, w.country_id AS weather_country_id
    FROM station_pairs JOIN stations a ON a.station_id = from_id JOIN stations w ON w.station_id = to_id
    WHERE from_source = 'openaq' AND to_source = 'noaa' AND w.country_id IS NOT NULL AND distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY from_id ORDER BY distance_km, to_id) = 1
),
winners AS (
    FROM (SELECT *, count(*) AS n FROM votes GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY air_country_id ORDER BY n DESC, weather_country_id) = 1
)
SELECT air_country_id, weather_country_id, country, n_stations, coalesce(n, 0) AS n_votes
FROM (
    SELECT country_id AS air_country_id, count(*) AS n_stations
    FROM located WHERE source = 'openaq' AND country_id IS NOT NULL GROUP BY ALL)
LEFT JOIN winners USING (air_country_id)
LEFT JOIN countries ON source = 'noaa' AND country_id = weather_country_id
