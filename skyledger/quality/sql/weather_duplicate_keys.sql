SELECT id, day AS date_, element, count(*) AS n_rows, count(DISTINCT number) AS n_values,
       min(number) AS min_value, max(number) AS max_value,
       min(published_on) AS first_published, max(published_on) AS last_published, n_values > 1 AS conflicting
FROM weather_rows
WHERE well_formed AND element IS NOT NULL
GROUP BY id, day, element
HAVING count(*) > 1
