FROM climate_facts WHERE source = 'noaa'
UNION ALL
SELECT station_id, source, date_, common_kpi_name, common_unit, data_value, observ_time
FROM weather_records ANTI JOIN climate_facts USING (station_id, date_, common_kpi_name, common_unit)
WHERE EXISTS (
    FROM weather_watermark
    WHERE file_year BETWEEN year(watermark) AND 2023
       OR file_year = 2024 AND (dayofyear(watermark) = 1 OR date_ >= watermark))
QUALIFY row_number() OVER (PARTITION BY station_id, date_, common_kpi_name, common_unit ORDER BY tie_break) = 1
