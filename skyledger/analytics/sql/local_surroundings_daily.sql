SELECT date_, common_kpi_name, common_unit, count(*) AS n_stations, avg(data_value) AS mean_value,
       min(data_value)::DOUBLE AS min_value, max(data_value)::DOUBLE AS max_value,
       first(station_id ORDER BY distance_km, station_id) AS nearest_station_id,
       first(data_value::DOUBLE ORDER BY distance_km, station_id) AS nearest_value
FROM valued_facts
JOIN (
    SELECT station_id, round(2 * 6371 * asin(least(1, sqrt(sin((phi - radians(52.5)) / 2) ^ 2
               + cos(phi) * cos(radians(52.5)) * sin((lam - radians(13.4)) / 2) ^ 2))), 9) AS distance_km
    FROM located) USING (station_id)
WHERE distance_km <= 50
GROUP BY ALL
