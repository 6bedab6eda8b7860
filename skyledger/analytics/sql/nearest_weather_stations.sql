SELECT from_id AS air_station_id, (row_number() OVER (PARTITION BY from_id ORDER BY distance_km, to_id))::INT AS rank,
       to_id AS weather_station_id, distance_km
FROM station_pairs
WHERE from_source = 'openaq' AND to_source = 'noaa'
QUALIFY rank <= 3
