SELECT station_id, source, date_, common_kpi_name, common_unit, data_value, observ_time
FROM weather_records ANTI JOIN climate_facts USING (station_id, date_, common_kpi_name, common_unit)
QUALIFY row_number() OVER (
    PARTITION BY station_id, date_, common_kpi_name, common_unit ORDER BY published_on, tie_break) = 1
