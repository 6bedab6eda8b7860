WITH lookup AS (
    FROM kpi_names UNION ALL BY NAME FROM standard_mappings ANTI JOIN kpi_names USING (orig_kpi_name, orig_unit, source)
),
stored (table_name, source, key) AS (
    SELECT 'climate_facts', source, [station_id, date_::VARCHAR, common_kpi_name, common_unit] FROM climate_facts
    UNION ALL SELECT 'stations', source, [station_id] FROM stations
    UNION ALL SELECT 'station_inventory', source, [station_id, common_kpi_name, common_unit] FROM station_inventory
    UNION ALL SELECT 'countries', source, [country_id, source] FROM countries
    UNION ALL SELECT 'kpi_names', source, [orig_kpi_name, orig_unit, source] FROM kpi_names
),
delivered (table_name, source, key) AS (
    SELECT 'climate_facts', source, [id, day::VARCHAR, common_kpi_name, common_unit]
    FROM weather_rows JOIN lookup ON source = 'noaa' AND orig_kpi_name = element
    WHERE well_formed AND year(day) BETWEEN 2021 AND 2024 AND EXISTS (
        FROM weather_watermark
        WHERE file_year BETWEEN year(watermark) AND 2023
           OR file_year = 2024 AND (dayofyear(watermark) = 1 OR day >= watermark))
    UNION SELECT 'climate_facts', source, [station_id, date_::VARCHAR, common_kpi_name, common_unit]
    FROM hourly_air_rows JOIN lookup ON source = 'openaq' AND orig_kpi_name = parameter AND orig_unit = unit
    WHERE NOT staged
    UNION SELECT 'stations', 'noaa', [station_id] FROM station_entries
    UNION SELECT 'stations', 'openaq', [station_id] FROM all_air_rows
    WHERE NOT staged AND station_id IS NOT NULL AND date_ >= DATE '2021-02-01'
    UNION SELECT 'station_inventory', source, ['noaa' || id, common_kpi_name, common_unit]
    FROM inventory_entries JOIN lookup ON source = 'noaa' AND orig_kpi_name = element
    UNION SELECT 'countries', 'noaa', [country_id, 'noaa'] FROM country_fields WHERE country_id <> ''
    UNION SELECT 'kpi_names', source, [orig_kpi_name, orig_unit, source] FROM lookup
),
afterwards AS (
    SELECT *, true AS old FROM stored
    UNION ALL SELECT *, false FROM delivered ANTI JOIN stored USING (table_name, key)
),
country_stations AS (
    SELECT station_id FROM stations WHERE country_id = 'GM'
    UNION FROM (
        SELECT station_id FROM station_entries WHERE station_id[:2] = 'GM'
        UNION SELECT station_id FROM all_air_rows WHERE NOT staged AND country = 'GM' AND date_ >= DATE '2021-02-01'
    ) ANTI JOIN stations USING (station_id)
)
SELECT table_name, source, count(*) FILTER (old) AS rows_before, count(*) AS rows_after FROM afterwards GROUP BY ALL
UNION ALL
SELECT 'monthly_datamart', 'all', 0, count(DISTINCT (key[1], key[2][:7]))
FROM afterwards WHERE table_name = 'climate_facts' AND key[1] IN (FROM country_stations)
