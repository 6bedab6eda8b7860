WITH RECURSIVE passes AS (
    SELECT station_id, common_kpi_name, month(date_)::INT AS month_of_year, count(*) AS n_values, 0 AS n_rounds,
           list(data_value::DOUBLE) AS kept
    FROM valued_facts WHERE common_kpi_name IN ('TMAX', 'TMIN') AND common_unit = '°C' GROUP BY ALL
    UNION ALL
    SELECT station_id, common_kpi_name, month_of_year, n_values, n_rounds + 1, remaining
    FROM (
        SELECT *, [x FOR x IN kept IF abs(x - mean) <= 3 * deviation + 1e-11] AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes))
    WHERE len(remaining) < len(kept)
)
SELECT station_id, common_kpi_name, month_of_year, n_values, len(kept) AS n_kept, n_rounds,
       list_avg(kept) AS mean_value, list_stddev_pop(kept) AS std_value
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY station_id, common_kpi_name, month_of_year)
