SELECT station_id, common_kpi_name, common_unit, date_utc, value, folder_day
FROM air_readings
QUALIFY row_number() OVER (
    PARTITION BY station_id, common_kpi_name, common_unit, date_utc ORDER BY folder_day, file_name, value) = 1
