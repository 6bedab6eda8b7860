WITH kpis AS (SELECT [common_kpi_name, common_unit] FROM kpi_names),
counts AS (
    SELECT 'climate_facts' AS table_name, count(*) AS n_rows,
           count(*) FILTER (t.source NOT IN ('noaa', 'openaq')) AS source,
           count(*) FILTER ([common_kpi_name, common_unit] NOT IN (FROM kpis)) AS kpi,
           count(*) FILTER (station_id NOT IN (SELECT station_id FROM stations)) AS station
    FROM climate_facts t
    UNION ALL BY NAME
    SELECT 'station_inventory' AS table_name, count(*) AS n_rows,
           count(*) FILTER (t.source NOT IN ('noaa', 'openaq')) AS source,
           count(*) FILTER ([common_kpi_name, common_unit] NOT IN (FROM kpis)) AS kpi,
           count(*) FILTER (regexp_replace(station_id, '^noaa', '') NOT IN (SELECT station_id FROM stations)) AS station
    FROM station_inventory t
    UNION ALL BY NAME
    SELECT 'stations' AS table_name, count(*) AS n_rows,
           count(*) FILTER (t.source NOT IN ('noaa', 'openaq')) AS source,
           count(*) FILTER (t.latitude NOT BETWEEN -90 AND 90) AS latitude,
           count(*) FILTER (t.longitude NOT BETWEEN -180 AND 180) AS longitude,
           count(t.country_id) FILTER (c.source IS NULL) AS country
    FROM stations t LEFT JOIN countries c ON c.country_id = t.country_id AND c.source = t.source
    UNION ALL BY NAME
    SELECT 'countries' AS table_name, count(*) AS n_rows, count(*) FILTER (t.source NOT IN ('noaa', 'openaq')) AS source
    FROM countries t
    UNION ALL BY NAME
    SELECT 'kpi_names' AS table_name, count(*) AS n_rows, count(*) FILTER (t.source NOT IN ('noaa', 'openaq')) AS source
    FROM kpi_names t
)
SELECT table_name, rule, n_rows, n_violations
FROM counts UNPIVOT (n_violations FOR rule IN (source, kpi, station, latitude, longitude, country))
