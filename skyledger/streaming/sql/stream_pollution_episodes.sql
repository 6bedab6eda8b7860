WITH high_hours AS (
    SELECT station_id, hour, max(value) AS peak,
           hour - lag(hour) OVER (PARTITION BY station_id ORDER BY hour) > INTERVAL 3 HOURS AS after_pause
    FROM air_readings
    WHERE common_kpi_name = 'PM25' AND common_unit = 'µg/m³' AND value > 50 AND hour IS NOT NULL
    GROUP BY station_id, hour
)
SELECT station_id, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours, max(peak) AS peak_value
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY station_id ORDER BY hour) AS episode FROM high_hours)
GROUP BY station_id, episode
