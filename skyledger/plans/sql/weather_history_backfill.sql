SELECT station_id, source, date_, common_kpi_name, common_unit, data_value, observ_time
FROM weather_records
WHERE file_year BETWEEN 2021 AND 2024
QUALIFY row_number() OVER (
    PARTITION BY station_id, date_, common_kpi_name, common_unit ORDER BY file_year, tie_break) = 1
