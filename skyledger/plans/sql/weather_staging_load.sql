WITH inputs (table_name, texts, names, widths) AS (
    SELECT 'weather_raw', [id, date_, element, data_value, m_flag, q_flag, s_flag, observ_time],
           'id date_ element data_value m_flag q_flag s_flag observ_time', [11, 8, 4, 5, 1, 1, 1, 4]
    FROM weather_raw
    UNION ALL
    SELECT 'station_lines', [id, latitude, longitude, elevation, state, name, gsn_flag, hcn_crn_flag, wmo_id],
           'id latitude longitude elevation state name gsn_flag hcn_crn_flag wmo_id', [11, 9, 9, 6, 2, 30, 3, 3, 5]
    FROM station_fields
    UNION ALL
    SELECT 'inventory_lines', [id, latitude, longitude, element, from_year, until_year],
           'id latitude longitude element from_year until_year', [11, 9, 9, 4, 4, 4]
    FROM inventory_fields
    UNION ALL
    SELECT 'country_lines', [country_id, country], 'country_id country', [2, 64] FROM country_fields
),
judged AS (
    SELECT *, list_filter(list_transform(string_split(names, ' '), lambda name, i: CASE
               WHEN (i = 1 OR name = 'date_') AND NOT regexp_matches(coalesce(texts[i], ''), '[^ \t\r\n]')
                   THEN ['missing', name]
               WHEN length(texts[i]) > widths[i] THEN ['too_long', name] END), lambda found: found IS NOT NULL)[1] AS fault
    FROM inputs
)
SELECT table_name, coalesce(fault[1], 'staged') AS outcome, fault[2] AS field_name,
       array_to_string([coalesce(text, '') FOR text IN texts], '|') AS fields
FROM judged
