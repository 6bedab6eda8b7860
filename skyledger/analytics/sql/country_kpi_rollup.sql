SELECT source, common_kpi_name, common_unit, coalesce(place, 'ALL') AS country_id,
       coalesce(month_label, year_label, 'ALL') AS period,
       count(*) AS n_values, count(DISTINCT station_id) AS n_stations,
       avg(data_value) AS avg_value, min(data_value)::DOUBLE AS min_value, max(data_value)::DOUBLE AS max_value
FROM (
    SELECT f.*, coalesce(country_id, '??') AS place,
           strftime(date_, '%Y') AS year_label, strftime(date_, '%Y-%m') AS month_label
    FROM valued_facts f LEFT JOIN stations USING (station_id))
GROUP BY source, common_kpi_name, common_unit, ROLLUP (place), ROLLUP (year_label, month_label)
