SELECT station_id, common_kpi_name, common_unit, date_utc, value, folder_day
FROM air_readings
WHERE value >= 0 AND hour IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, common_kpi_name, common_unit
    ORDER BY date_utc DESC, folder_day DESC, file_name DESC, value DESC) = 1
