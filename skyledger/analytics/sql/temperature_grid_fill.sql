WITH RECURSIVE grid (month, cell_lat, cell_lon, tmax_c, fill_round) USING KEY (month, cell_lat, cell_lon) AS (
    SELECT month, cell_lat, cell_lon, avg(mean), 0
    FROM (
        SELECT station_id, month, avg(data_value) AS mean FROM valued_facts
        WHERE common_kpi_name = 'TMAX' AND common_unit = '°C' AND data_value BETWEEN -90 AND 60 GROUP BY ALL)
    JOIN located USING (station_id)
    GROUP BY ALL
    UNION ALL
    SELECT month, cell_lat, cell_lon, avg(tmax_c), max(fill_round) + 1
    FROM (
        SELECT month, cell_lat + unnest([1, -1, 0, 0]) AS cell_lat,
               (cell_lon + unnest([0, 0, 1, -1]) + 540) % 360 - 180 AS cell_lon, tmax_c, fill_round
        FROM grid WHERE fill_round < 5)
    ANTI JOIN recurring.grid USING (month, cell_lat, cell_lon)
    WHERE cell_lat BETWEEN -90 AND 89
    GROUP BY ALL
)
FROM grid
