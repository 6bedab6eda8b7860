SELECT station_id, count(*) AS n_rows, count(DISTINCT (location, city, country)) AS n_spellings,
       count(DISTINCT (latitude_number, longitude_number))
           FILTER (latitude_number IS NOT NULL AND longitude_number IS NOT NULL) AS n_positions,
       coalesce(bool_or(mobile = 'true'), false) AS any_mobile
FROM air_rows
WHERE station_id IS NOT NULL
GROUP BY station_id
HAVING n_spellings > 1 OR n_positions > 1
