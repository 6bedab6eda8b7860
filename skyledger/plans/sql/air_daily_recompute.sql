WITH means AS (
    SELECT station_id, date_, common_kpi_name, common_unit, round(avg(value), 10) AS mean
    FROM (
        FROM air_readings WHERE date_ >= (SELECT min(folder_day) FROM air_raw)
        QUALIFY row_number() OVER (
            PARTITION BY station_id, common_kpi_name, common_unit, date_utc
            ORDER BY folder_day DESC, file_name DESC, value DESC) = 1)
    GROUP BY ALL
)
SELECT station_id, 'openaq' AS source, date_, common_kpi_name, common_unit,
       coalesce(mean, data_value::DOUBLE) AS data_value, observ_time,
       CASE WHEN mean IS NULL THEN 'kept' WHEN f.source IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM climate_facts f FULL JOIN means USING (station_id, date_, common_kpi_name, common_unit)
WHERE coalesce(f.source, 'openaq') = 'openaq'
