SELECT f.*, name, latitude, longitude, elevation, country
FROM climate_facts f
JOIN stations s USING (station_id)
LEFT JOIN countries c ON c.country_id = s.country_id AND c.source = s.source
WHERE s.country_id = 'GM' AND f.source = 'noaa' AND common_kpi_name IN ('TMAX', 'TMIN', 'PRCP')
  AND date_ BETWEEN DATE '2022-07-01' AND DATE '2023-06-30'
