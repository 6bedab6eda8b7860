SELECT file_name, modified_at, line
FROM (
    SELECT 'stations' AS file_name, TIMESTAMP '2024-01-01' AS copied_at, * FROM station_lines
    UNION ALL SELECT 'inventory', TIMESTAMP '1900-01-01', * FROM inventory_lines
    UNION ALL SELECT 'countries', TIMESTAMP '2024-01-01', * FROM country_lines)
WHERE modified_at > copied_at
QUALIFY modified_at = max(modified_at) OVER (PARTITION BY file_name)
