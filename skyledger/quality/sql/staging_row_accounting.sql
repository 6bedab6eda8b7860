SELECT source, delivery_day, outcome, count(*) AS n_rows
FROM (
    SELECT 'noaa' AS source, published_on AS delivery_day,
           CASE WHEN NOT has_key THEN 'missing_key'
                WHEN day IS NULL THEN 'bad_date'
                WHEN NOT well_formed THEN 'bad_value'
                WHEN year(day) NOT BETWEEN 2021 AND 2024 THEN 'out_of_range'
                WHEN NOT EXISTS (FROM kpi_names k WHERE k.source = 'noaa' AND orig_kpi_name = element) THEN 'unmapped'
                ELSE 'usable' END AS outcome
    FROM weather_rows
    UNION ALL
    SELECT 'openaq', folder_day,
           CASE WHEN station_id IS NULL THEN 'missing_key'
                WHEN date_ IS NULL THEN 'bad_date'
                WHEN value_number IS NULL THEN 'bad_value'
                WHEN date_ NOT BETWEEN DATE '2021-02-01' AND DATE '2024-12-31' THEN 'out_of_range'
                WHEN common_unit IS NULL THEN 'unmapped'
                WHEN NOT hourly THEN 'not_hourly'
                ELSE 'usable' END
    FROM air_rows LEFT JOIN kpi_names ON source = 'openaq' AND orig_kpi_name = parameter AND orig_unit = unit)
GROUP BY ALL
