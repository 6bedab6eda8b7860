SELECT station_id, common_kpi_name, common_unit, date_local[12:13]::INT AS local_hour,
       count(*) AS n_readings, avg(value) AS mean_value
FROM air_readings
WHERE value >= 0 AND regexp_full_match(date_local[11:13], 'T([01]\d|2[0-3])')
GROUP BY ALL
