WITH hourly AS (
    SELECT station_id, common_kpi_name, common_unit, hour, avg(value) AS value
    FROM air_readings WHERE value >= 0 AND hour IS NOT NULL GROUP BY ALL
),
spans AS (
    SELECT *, avg(value) OVER span AS average FROM hourly
    WINDOW span AS (
        PARTITION BY station_id, common_kpi_name, common_unit ORDER BY hour RANGE INTERVAL 7 HOURS PRECEDING)
    QUALIFY count(*) OVER span >= 6
)
SELECT station_id, hour::DATE AS date_, common_kpi_name, common_unit, count(*) AS n_spans, max(average) AS peak_value
FROM spans GROUP BY ALL
