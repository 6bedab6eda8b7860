WITH widths (table_name, field_name, max_allowed) AS (
    SELECT 'weather_raw', unnest(['id', 'date_', 'element', 'data_value', 'm_flag', 'q_flag', 's_flag', 'observ_time']),
           unnest([11, 8, 4, 5, 1, 1, 1, 4])
    UNION ALL
    SELECT 'station_lines',
           unnest(['id', 'latitude', 'longitude', 'elevation', 'state', 'name', 'gsn_flag', 'hcn_crn_flag', 'wmo_id']),
           unnest([11, 9, 9, 6, 2, 30, 3, 3, 5])
    UNION ALL
    SELECT 'inventory_lines', unnest(['id', 'latitude', 'longitude', 'element', 'from_year', 'until_year']),
           unnest([11, 9, 9, 4, 4, 4])
    UNION ALL
    SELECT 'country_lines', unnest(['country_id', 'country']), unnest([2, 64])
),
records (table_name, record) AS (
    SELECT 'weather_raw', to_json(t) FROM weather_raw t
    UNION ALL SELECT 'station_lines', to_json(t) FROM station_fields t
    UNION ALL SELECT 'inventory_lines', to_json(t) FROM inventory_fields t
    UNION ALL SELECT 'country_lines', to_json(t) FROM country_fields t
)
SELECT table_name, field_name, max_allowed,
       count(record) FILTER (trim(coalesce(text, ''), E' \t\r\n') = '') AS n_blank,
       count(*) FILTER (length(text) > max_allowed) AS n_too_long,
       coalesce(max(length(text)), 0)::INT AS max_length, n_too_long = 0 AS passed
FROM (SELECT *, record ->> field_name AS text FROM widths LEFT JOIN records USING (table_name))
GROUP BY table_name, field_name, max_allowed
