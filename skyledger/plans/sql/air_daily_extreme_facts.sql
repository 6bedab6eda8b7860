FROM (
    SELECT station_id, source, date_, kpi || '_' || upper(aggregation) AS common_kpi_name, common_unit,
           round(CASE aggregation WHEN 'min' THEN low WHEN 'max' THEN high ELSE middle END, 10) AS data_value,
           NULL::VARCHAR AS observ_time, aggregation
    FROM (SELECT station_id, source, date_, common_kpi_name AS kpi, common_unit,
                 min(value)::DOUBLE AS low, max(value)::DOUBLE AS high, median(value::DOUBLE) AS middle
          FROM air_readings GROUP BY ALL),
         unnest(['min', 'max', 'median']) AS kinds (aggregation)
) ANTI JOIN climate_facts USING (station_id, date_, common_kpi_name, common_unit)
