SELECT station_id, source, date_, common_kpi_name, common_unit, round(avg(value), 10) AS data_value,
       NULL::VARCHAR AS observ_time
FROM air_readings ANTI JOIN climate_facts USING (station_id, date_, common_kpi_name, common_unit)
GROUP BY ALL
