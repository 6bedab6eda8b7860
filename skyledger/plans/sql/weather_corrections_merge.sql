WITH winners AS (
    FROM weather_records
    QUALIFY row_number() OVER (
        PARTITION BY station_id, date_, common_kpi_name, common_unit ORDER BY published_on DESC, tie_break) = 1
)
SELECT station_id, date_, common_kpi_name, common_unit, if(f.source IS NULL, 'inserted', 'updated') AS action,
       f.data_value AS old_value, w.data_value AS new_value, w.observ_time
FROM winners w LEFT JOIN climate_facts f USING (station_id, date_, common_kpi_name, common_unit)
WHERE f.source IS NULL OR f.data_value IS DISTINCT FROM w.data_value OR f.observ_time IS DISTINCT FROM w.observ_time
