WITH keys (table_name, key) AS (
    SELECT 'station_lines', id FROM station_fields
    UNION ALL SELECT 'inventory_lines', id FROM inventory_fields
    UNION ALL SELECT 'country_lines', country_id FROM country_fields
    UNION ALL SELECT 'weather_raw', coalesce(id, '') FROM weather_raw
    UNION ALL SELECT 'air_raw', coalesce(location, '') FROM air_raw
),
counts AS (
    SELECT table_name, count(key) AS n_rows, count(*) FILTER (trim(key, E' \t\r\n') = '') AS n_missing
    FROM (SELECT unnest(['station_lines', 'inventory_lines', 'country_lines', 'weather_raw', 'air_raw']) AS table_name)
    LEFT JOIN keys USING (table_name)
    GROUP BY ALL
)
SELECT table_name, 'missing_key' AS check_name, n_missing AS observed, true AS must_equal, n_missing = 0 AS passed
FROM counts
UNION ALL SELECT table_name, 'row_count', n_rows, false, n_rows <> 0 FROM counts
