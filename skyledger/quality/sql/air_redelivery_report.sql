SELECT folder_day, country, count(*) FILTER (delivery = 1) AS n_first,
       count(*) FILTER (delivery > 1 AND value_number = first_number) AS n_repeats,
       count(*) FILTER (value_number <> first_number) AS n_corrections,
       count(*) FILTER (folder_day - date_ >= 2) AS n_late
FROM (
    SELECT *, row_number() OVER deliveries AS delivery, first_value(value_number) OVER deliveries AS first_number
    FROM air_rows
    WHERE station_id IS NOT NULL AND date_ IS NOT NULL AND value_number IS NOT NULL
    WINDOW deliveries AS (
        PARTITION BY station_id, date_utc, parameter, unit, averaging_unit, averaging_value
        ORDER BY folder_day, file_name, value_number))
GROUP BY ALL
