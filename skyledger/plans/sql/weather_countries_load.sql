FROM countries
UNION ALL
SELECT country_id, first(country ORDER BY modified_at, country), 'noaa'
FROM country_fields
WHERE country_id <> '' AND country_id NOT IN (SELECT country_id FROM countries WHERE source = 'noaa')
GROUP BY country_id
