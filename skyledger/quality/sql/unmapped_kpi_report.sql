SELECT 'noaa' AS source, coalesce(element, '') AS orig_kpi_name, '' AS orig_unit, count(*) AS n_rows,
       count(DISTINCT id) AS n_stations, min(day) AS first_date, max(day) AS last_date
FROM weather_rows ANTI JOIN kpi_names k ON k.source = 'noaa' AND k.orig_kpi_name = element
WHERE well_formed
GROUP BY ALL
UNION ALL
SELECT 'openaq', coalesce(parameter, ''), coalesce(unit, ''), count(*), count(DISTINCT station_id),
       min(date_), max(date_)
FROM air_rows ANTI JOIN kpi_names k ON k.source = 'openaq' AND k.orig_kpi_name = parameter AND k.orig_unit = unit
WHERE station_id IS NOT NULL AND date_ IS NOT NULL AND value_number IS NOT NULL
GROUP BY ALL
