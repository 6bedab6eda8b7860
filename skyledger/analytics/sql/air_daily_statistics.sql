SELECT station_id, date_, common_kpi_name, common_unit, count(*) AS n_readings, min(value)::DOUBLE AS min_value,
       max(value)::DOUBLE AS max_value, median(value::DOUBLE) AS median_value, avg(value) AS mean_value
FROM air_readings GROUP BY ALL
