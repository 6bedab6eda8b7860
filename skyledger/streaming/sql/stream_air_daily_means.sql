SELECT station_id, date_, common_kpi_name, common_unit, count(*) AS n_readings, avg(value) AS data_value
FROM air_readings GROUP BY ALL
