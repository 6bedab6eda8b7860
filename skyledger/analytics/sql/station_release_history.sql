WITH releases AS (
    SELECT modified_at, row_number() OVER (ORDER BY modified_at) AS number FROM station_lines GROUP BY modified_at
),
entries AS (
    FROM station_entries JOIN releases USING (modified_at)
    QUALIFY row_number() OVER (PARTITION BY station_id, number ORDER BY name, latitude, longitude, elevation) = 1
),
versions AS (
    SELECT station_id, name, latitude, longitude, elevation, run,
           min(modified_at) AS valid_from, max(number) + 1 AS number
    FROM (
        SELECT *, number - row_number() OVER (
                   PARTITION BY station_id, name, latitude, longitude, elevation ORDER BY number) AS run
        FROM entries)
    GROUP BY ALL
)
SELECT station_id, valid_from, modified_at AS valid_to, name, latitude, longitude, elevation
FROM versions LEFT JOIN releases USING (number)
