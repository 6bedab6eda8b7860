SELECT *, avg(monthly_mean) OVER same_month AS normal, count(*) OVER same_month AS n_years,
       monthly_mean - normal AS anomaly
FROM (
    SELECT station_id, common_kpi_name, common_unit, month, avg(data_value) AS monthly_mean
    FROM valued_facts GROUP BY ALL HAVING count(*) >= 20)
WINDOW same_month AS (PARTITION BY station_id, common_kpi_name, common_unit, month(month))
QUALIFY n_years >= 2
