WITH latest AS (
    SELECT 'noaa' || id AS station_id, common_kpi_name, common_unit,
           from_year::INT AS new_from, until_year::INT AS new_until
    FROM inventory_entries JOIN kpi_names ON source = 'noaa' AND orig_kpi_name = element
    QUALIFY row_number() OVER (
        PARTITION BY id, common_kpi_name, common_unit ORDER BY modified_at DESC, until_year DESC, from_year) = 1
)
SELECT station_id, coalesce(source, 'noaa') AS source, common_kpi_name, common_unit,
       coalesce(new_from, from_year) AS from_year, coalesce(new_until, until_year) AS until_year
FROM station_inventory FULL JOIN latest USING (station_id, common_kpi_name, common_unit)
