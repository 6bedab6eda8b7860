WITH RECURSIVE traits AS (
    SELECT station_id, [country, lower(replace(location || coalesce(city, 'None'), ' ', ''))] AS trait
    FROM air_rows WHERE station_id IS NOT NULL
    UNION
    SELECT station_id, [country, latitude_number::VARCHAR, longitude_number::VARCHAR]
    FROM air_rows
    WHERE station_id IS NOT NULL AND mobile IS DISTINCT FROM 'true' AND abs(latitude_number) + abs(longitude_number) > 0
),
links AS (SELECT DISTINCT a.station_id AS from_id, b.station_id AS to_id FROM traits a JOIN traits b USING (trait)),
reachable (station_id, other) AS (
    SELECT from_id, to_id FROM links
    UNION SELECT station_id, to_id FROM reachable JOIN links ON from_id = other
)
SELECT station_id, min(other) AS canonical_id, count(*) AS n_ids FROM reachable GROUP BY ALL
