SELECT cell_lat, cell_lon, month, common_kpi_name, common_unit, count(*) AS n_stations,
       sum(n)::BIGINT AS n_values, avg(mean) AS mean_value
FROM (
    SELECT station_id, month, common_kpi_name, common_unit, count(*) AS n, avg(data_value) AS mean
    FROM valued_facts GROUP BY ALL)
JOIN located USING (station_id)
GROUP BY ALL
