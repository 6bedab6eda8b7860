WITH steady AS (
    SELECT station_id, common_kpi_name, common_unit, hour, min(value) AS stuck_value
    FROM air_readings WHERE hour IS NOT NULL GROUP BY ALL HAVING count(DISTINCT value) = 1
)
SELECT station_id, common_kpi_name, common_unit, min(hour) AS first_hour, max(hour) AS last_hour,
       count(*) AS n_hours, stuck_value
FROM (
    SELECT *, hour - to_hours(row_number() OVER (
               PARTITION BY station_id, common_kpi_name, common_unit, stuck_value ORDER BY hour)) AS run
    FROM steady)
GROUP BY station_id, common_kpi_name, common_unit, stuck_value, run
HAVING count(*) >= 12
