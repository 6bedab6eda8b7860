SELECT f.*, flagged_on, q_flag
FROM climate_facts f JOIN (
    SELECT station_id, date_, common_kpi_name, common_unit, max(published_on) AS flagged_on, min(q_flag) AS q_flag
    FROM (FROM mapped_weather
          QUALIFY published_on = max(published_on) OVER (PARTITION BY station_id, date_, common_kpi_name, common_unit)) c
    GROUP BY ALL
    HAVING bool_and(coalesce(regexp_matches(c.q_flag, '[^ \t\r\n]'), false))
) USING (station_id, date_, common_kpi_name, common_unit)
WHERE source = 'noaa'
