FROM stations
UNION ALL
SELECT station_id, 'openaq', latitude_number, longitude_number, -99999.9, country, location[:50]
FROM air_rows ANTI JOIN stations USING (station_id)
WHERE station_id IS NOT NULL AND date_ >= DATE '2021-02-01'
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY folder_day, location[:50], latitude_number NULLS LAST, longitude_number NULLS LAST) = 1
