WITH promised AS (SELECT station_id AS inventory_id, * FROM station_inventory WHERE source = 'noaa'),
found AS (
    SELECT 'noaa' || station_id AS inventory_id, common_kpi_name, common_unit,
           min(year(date_))::INT AS first_year, max(year(date_))::INT AS last_year, count(*) AS n
    FROM climate_facts WHERE source = 'noaa' GROUP BY ALL
)
SELECT inventory_id, common_kpi_name, common_unit, from_year, until_year, first_year, last_year,
       coalesce(n, 0) AS n_facts,
       CASE WHEN source IS NULL THEN 'not_listed'
            WHEN n IS NULL THEN 'no_facts'
            WHEN from_year + until_year IS NULL THEN 'unknown_years'
            WHEN first_year >= from_year AND last_year <= until_year THEN 'covered'
            ELSE 'outside' END AS status
FROM promised FULL JOIN found USING (inventory_id, common_kpi_name, common_unit)
