SELECT date_, common_kpi_name, common_unit, f.source, coalesce(country_id, '??') AS country_id, count(*) AS n_stations,
       list(station_id ORDER BY station_id) AS station_ids, list(data_value::DOUBLE ORDER BY station_id) AS data_values
FROM valued_facts f LEFT JOIN stations USING (station_id)
GROUP BY ALL
