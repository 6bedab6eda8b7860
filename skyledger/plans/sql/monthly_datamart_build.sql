SELECT station_id, date_trunc('month', date_)::DATE AS month,
       coalesce(max(data_value) FILTER (common_kpi_name = 'TMAX'), -9999)::DOUBLE AS max_tmax_c,
       coalesce(min(data_value) FILTER (common_kpi_name = 'TMIN'), -9999)::DOUBLE AS min_tmin_c,
       coalesce(avg(data_value) FILTER (common_kpi_name = 'TMAX'), -9999) AS avg_tmax_c,
       coalesce(avg(data_value) FILTER (common_kpi_name = 'TMIN'), -9999) AS avg_tmin_c,
       coalesce(sum(data_value) FILTER (common_kpi_name = 'PRCP'), 0)::DOUBLE AS sum_prcp
FROM climate_facts
WHERE station_id IN (SELECT station_id FROM stations WHERE country_id = 'GM')
GROUP BY ALL
