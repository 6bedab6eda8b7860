WITH timed AS (
    SELECT station_id, common_kpi_name, common_unit, hour, value_number,
           CASE WHEN regexp_full_match(averaging_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(averaging_value AS DECIMAL(28, 10)) END
           * CASE lower(averaging_unit) WHEN 'minutes' THEN 1 WHEN 'hours' THEN 60 END AS length
    FROM air_rows JOIN kpi_names ON source = 'openaq' AND orig_kpi_name = parameter AND orig_unit = unit
    WHERE station_id IS NOT NULL AND hour IS NOT NULL AND value_number >= 0
      AND date_ BETWEEN DATE '2021-02-01' AND DATE '2024-12-31'
),
covered AS (
    SELECT *, hour + to_minutes(unnest(range(length::INT))) AS moment
    FROM timed WHERE length BETWEEN 1 AND 1440 AND length = floor(length)
)
SELECT station_id, moment::DATE AS date_, common_kpi_name, common_unit, count(*)::INT AS covered_minutes,
       avg(level) AS mean_value
FROM (SELECT station_id, common_kpi_name, common_unit, moment, avg(value_number) AS level FROM covered GROUP BY ALL)
GROUP BY ALL
