SELECT station_id, date_, common_kpi_name, common_unit, data_value,
       max(weather) FILTER (weather_kpi = 'TMAX') AS tmax_c,
       max(weather) FILTER (weather_kpi = 'TMIN') AS tmin_c,
       max(weather) FILTER (weather_kpi = 'PRCP') AS prcp_mm
FROM valued_facts LEFT JOIN local_weather USING (station_id, date_)
WHERE source = 'openaq'
GROUP BY ALL
