SELECT partition_name, count(date_) AS n_facts, count(DISTINCT station_id) AS n_stations,
       min(date_) AS first_date, max(date_) AS last_date
FROM (SELECT unnest(['2021', '2022', '2023', '2024', 'rejected']) AS partition_name)
LEFT JOIN climate_facts ON partition_name = if(year(date_) BETWEEN 2021 AND 2024, year(date_)::VARCHAR, 'rejected')
GROUP BY ALL
