SELECT station_id, common_kpi_name, common_unit, weather_kpi, count(*) AS n_days,
       CASE WHEN count(DISTINCT data_value) > 1 AND count(DISTINCT weather) > 1
            THEN corr(data_value, weather) END AS correlation
FROM valued_facts JOIN local_weather USING (station_id, date_)
WHERE source = 'openaq'
GROUP BY ALL
HAVING count(*) >= 30
