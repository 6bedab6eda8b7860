SELECT station_id, date_, common_kpi_name, common_unit, data_value,
       count(data_value) OVER last_7 AS n_7d, avg(data_value) OVER last_7 AS mean_7d,
       count(data_value) OVER last_30 AS n_30d, avg(data_value) OVER last_30 AS mean_30d
FROM climate_facts
WINDOW series AS (PARTITION BY station_id, common_kpi_name, common_unit ORDER BY date_),
       last_7 AS (series RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (series RANGE INTERVAL 29 DAYS PRECEDING)
