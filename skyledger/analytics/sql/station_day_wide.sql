FROM (SELECT station_id, date_, common_kpi_name, common_unit, data_value FROM climate_facts)
PIVOT (first(data_value) FOR (common_kpi_name, common_unit) IN (
    ('TMAX', '°C') AS tmax_c, ('TMIN', '°C') AS tmin_c,
    ('PRCP', 'mm') AS prcp_mm, ('SNOW', 'mm') AS snow_mm, ('SNWD', 'mm') AS snwd_mm,
    ('PM25', 'µg/m³') AS pm25_ugm3, ('PM10', 'µg/m³') AS pm10_ugm3, ('O3', 'µg/m³') AS o3_ugm3,
    ('NO2', 'µg/m³') AS no2_ugm3, ('SO2', 'µg/m³') AS so2_ugm3, ('CO', 'µg/m³') AS co_ugm3,
    ('O3', 'ppm') AS o3_ppm, ('NO2', 'ppm') AS no2_ppm, ('SO2', 'ppm') AS so2_ppm, ('CO', 'ppm') AS co_ppm))
