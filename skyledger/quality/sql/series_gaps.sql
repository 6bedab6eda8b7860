SELECT station_id, common_kpi_name, common_unit, previous + 1 AS gap_start, date_ - 1 AS gap_end,
       (date_ - previous - 1)::INT AS n_days
FROM (
    SELECT *, lag(date_) OVER (PARTITION BY station_id, common_kpi_name, common_unit ORDER BY date_) AS previous
    FROM valued_facts)
WHERE date_ - previous > 1
