WITH RECURSIVE
high AS MATERIALIZED (
    SELECT station_id, date_, data_value, row_number() OVER (ORDER BY date_, station_id) AS node
    FROM climate_facts SEMI JOIN located USING (station_id)
    WHERE common_kpi_name = 'PM25' AND common_unit = 'µg/m³' AND data_value > 25 AND data_value <= 1000
),
links AS MATERIALIZED (
    SELECT x.node AS a, y.node AS b
    FROM high x JOIN station_pairs ON from_id = x.station_id JOIN high y ON to_id = y.station_id
    WHERE distance_km <= 50 AND abs(x.date_ - y.date_) <= 1
),
reached (origin, node) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT origin, b FROM reached JOIN links ON a = node
)
SELECT min(date_) AS first_date, arg_min(station_id, node) AS first_station_id, max(date_) AS last_date,
       count(DISTINCT station_id) AS n_stations, count(*) AS n_high_days, max(data_value) AS peak_value
FROM high JOIN (SELECT node, min(origin) AS event FROM reached GROUP BY node) USING (node)
GROUP BY event
