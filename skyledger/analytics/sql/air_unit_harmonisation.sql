SELECT station_id, date_, common_kpi_name, data_value::DOUBLE * if(common_unit = 'ppm', factor, 1) AS value_ugm3,
       common_unit = 'ppm' AS converted
FROM valued_facts
LEFT JOIN (VALUES ('O3', 1960), ('NO2', 1880), ('SO2', 2620), ('CO', 1150)) AS gases (common_kpi_name, factor)
    USING (common_kpi_name)
WHERE source = 'openaq' AND (common_unit = 'µg/m³' OR common_unit = 'ppm' AND factor IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY station_id, date_, common_kpi_name ORDER BY converted) = 1
