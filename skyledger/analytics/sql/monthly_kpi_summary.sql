SELECT station_id, common_kpi_name, common_unit, date_trunc('month', date_)::DATE AS month,
       count(*) AS n_facts, count(data_value) AS n_values, avg(data_value) AS avg_value,
       min(data_value)::DOUBLE AS min_value, max(data_value)::DOUBLE AS max_value, sum(data_value)::DOUBLE AS sum_value
FROM climate_facts GROUP BY ALL
