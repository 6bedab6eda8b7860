SELECT * REPLACE (data_value::DOUBLE AS data_value) FROM climate_facts WHERE source = 'openaq'
UNION ALL
SELECT station_id, source, date_, common_kpi_name, common_unit, round(avg(value), 10), NULL
FROM air_file_readings ANTI JOIN climate_facts USING (station_id, date_, common_kpi_name, common_unit)
WHERE folder_day = DATE '2024-01-09'
GROUP BY ALL
