SELECT country_id, common_kpi_name, common_unit, year,
       (row_number() OVER (
           PARTITION BY country_id, common_kpi_name, common_unit, year
           ORDER BY mean_value DESC, station_id))::INT AS rank,
       station_id, name, n_days, mean_value
FROM (
    SELECT station_id, common_kpi_name, common_unit, year(date_)::INT AS year,
           count(*) AS n_days, avg(data_value) AS mean_value
    FROM climate_facts WHERE source = 'openaq' AND data_value >= 0 GROUP BY ALL)
JOIN stations USING (station_id)
WHERE country_id IS NOT NULL AND n_days >= 20
QUALIFY rank <= 10
