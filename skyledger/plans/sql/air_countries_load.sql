FROM countries
UNION ALL
SELECT DISTINCT country, NULL, 'openaq'
FROM air_rows
WHERE station_id IS NOT NULL AND date_ >= DATE '2021-02-01'
  AND country NOT IN (SELECT country_id FROM countries WHERE source = 'openaq')
