WITH spans AS (
    SELECT station_id, common_kpi_name, common_unit,
           year(min(date_))::INT AS new_from, year(max(date_))::INT AS new_until
    FROM (FROM air_readings UNION ALL BY NAME FROM climate_facts WHERE source = 'openaq')
    GROUP BY ALL
)
SELECT station_id, coalesce(source, 'openaq') AS source, common_kpi_name, common_unit,
       coalesce(new_from, from_year) AS from_year, coalesce(new_until, until_year) AS until_year
FROM station_inventory FULL JOIN spans USING (station_id, common_kpi_name, common_unit)
