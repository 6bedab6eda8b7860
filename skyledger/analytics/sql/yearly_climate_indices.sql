WITH days AS (
    SELECT *, year(date_)::INT AS year FROM valued_facts
    WHERE common_kpi_name IN ('TMAX', 'TMIN') AND common_unit = '°C' OR common_kpi_name = 'PRCP' AND common_unit = 'mm'
),
dry_days AS (
    SELECT station_id, year, date_ - (row_number() OVER (PARTITION BY station_id ORDER BY date_))::INT AS spell
    FROM days WHERE common_kpi_name = 'PRCP' AND data_value < 1
),
spells AS (
    SELECT station_id, year, max(n) AS longest FROM (SELECT *, count(*) AS n FROM dry_days GROUP BY ALL) GROUP BY ALL
)
SELECT station_id, year,
       (sum((data_value < 0)::INT) FILTER (common_kpi_name = 'TMIN'))::BIGINT AS frost_days,
       (sum((data_value > 25)::INT) FILTER (common_kpi_name = 'TMAX'))::BIGINT AS summer_days,
       (sum((data_value >= 1)::INT) FILTER (common_kpi_name = 'PRCP'))::BIGINT AS wet_days,
       max(coalesce(longest, 0)) FILTER (common_kpi_name = 'PRCP') AS longest_dry_spell
FROM days LEFT JOIN spells USING (station_id, year)
GROUP BY ALL
