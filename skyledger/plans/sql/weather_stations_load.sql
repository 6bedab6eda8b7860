FROM stations
UNION ALL
SELECT station_id, 'noaa', latitude, longitude, elevation, station_id[:2], name
FROM station_entries ANTI JOIN stations USING (station_id)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY modified_at, name, latitude, longitude, elevation) = 1
