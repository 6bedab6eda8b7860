WITH stored (table_name, key, also_required, too_wide) AS (
    SELECT 'climate_facts', [station_id, date_::VARCHAR, common_kpi_name, common_unit], source,
           length(common_kpi_name) > 16 OR length(common_unit) > 8 OR length(observ_time) > 4
    FROM climate_facts
    UNION ALL
    SELECT 'stations', [station_id], source, length(country_id) > 2 OR length(name) > 50 FROM stations
    UNION ALL
    SELECT 'station_inventory', [station_id, common_kpi_name, common_unit], source,
           length(common_kpi_name) > 16 OR length(common_unit) > 8
    FROM station_inventory
    UNION ALL
    SELECT 'countries', [country_id, source], '', length(country_id) > 2 FROM countries
    UNION ALL
    SELECT 'kpi_names', [orig_kpi_name, orig_unit, source], common_kpi_name || common_unit,
           greatest(length(orig_kpi_name), length(common_kpi_name)) > 16
           OR greatest(length(orig_unit), length(common_unit)) > 8
    FROM kpi_names
),
counts AS (
    SELECT table_name,
           count(key) FILTER (list_count(key) < len(key) OR also_required IS NULL) AS required_columns,
           count(*) FILTER (occurrence = 2) AS unique_key,
           count(*) FILTER (too_wide) AS text_widths
    FROM (SELECT unnest(['climate_facts', 'stations', 'station_inventory', 'countries', 'kpi_names']) AS table_name)
    LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY table_name, key) AS occurrence FROM stored) USING (table_name)
    GROUP BY table_name
)
SELECT table_name, check_name, observed, true AS must_equal, observed = 0 AS passed
FROM counts UNPIVOT (observed FOR check_name IN (required_columns, unique_key, text_widths))
