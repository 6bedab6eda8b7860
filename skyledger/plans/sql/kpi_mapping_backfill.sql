WITH added AS (
    FROM (VALUES ('TAVG', '1/10°C', '°C', 'noaa'), ('TOBS', '1/10°C', '°C', 'noaa'), ('AWND', '1/10m/s', 'm/s', 'noaa'),
                 ('bc', 'µg/m³', 'µg/m³', 'openaq')) AS wanted (orig_kpi_name, orig_unit, common_unit, source)
    ANTI JOIN kpi_names USING (orig_kpi_name, orig_unit, source)
)
FROM (
    SELECT id AS station_id, source, day AS date_, element AS common_kpi_name, common_unit,
           round(number * 0.1, 10)::DOUBLE AS data_value, observ_time
    FROM weather_rows JOIN added ON source = 'noaa' AND orig_kpi_name = element
    WHERE well_formed AND file_year BETWEEN 2021 AND 2024 AND year(day) BETWEEN 2021 AND 2024
    QUALIFY row_number() OVER (
        PARTITION BY id, day, element
        ORDER BY file_year, observ_time NULLS LAST, m_flag NULLS FIRST, q_flag NULLS FIRST, s_flag NULLS FIRST,
                 number NULLS LAST) = 1
    UNION ALL
    SELECT station_id, source, date_, upper(parameter), common_unit, round(avg(value_number), 10), NULL
    FROM hourly_air_rows JOIN added ON source = 'openaq' AND orig_kpi_name = parameter AND orig_unit = unit
    WHERE staged
    GROUP BY ALL
) ANTI JOIN climate_facts USING (station_id, date_, common_kpi_name, common_unit)
